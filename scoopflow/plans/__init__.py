"""Jobs and reports, organized into one package per business domain.

Each package's modules operate on DataFrames or a store. Its ``queries`` module binds them to the
tables in a data directory as functions of ``(spark, data_dir)``. Queries that write use a temporary
fork of the store and leave the data directory unchanged.
"""
