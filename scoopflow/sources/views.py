"""Expose a store's eleven tables as a named database in the Spark catalog.

Each table is a view over one shared view that unions the current version of all eleven. A commit
alters only the shared view, so queries see commits atomically. The optimizer prunes the other ten
branches of the union, leaving the same scan as a direct read from the store.
"""

from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from scoopflow.functions.sql import literal
from scoopflow.model import STORE_SCHEMAS, parse_column_types, get_store_columns
from scoopflow.sources.tables import FILES_DATABASE, Table, short_digest
from scoopflow.workspace import new_scratch_path, get_checkpoint_dir

# Store metadata key indicating that SQL access is enabled.
SQL_ENABLED_KEY = "sql.open"

TableFinder = Callable[[str], Table | None]

_ALL_COLUMNS = parse_column_types(", ".join(STORE_SCHEMAS.values()))


def register_database(
    spark: SparkSession, database: str, root: str, find_table: TableFinder
) -> None:
    """Drop and recreate ``database`` with views of the tables in the store at ``root``.

    Raises ``ValueError`` if the database contains physical tables, because dropping it would delete
    their files.
    """
    quoted_db = "`{}`".format(database.replace("`", "``"))
    union_sql = _build_union_sql(spark, find_table)
    if spark.catalog.databaseExists(quoted_db):
        _drop_database(spark, quoted_db)
    spark.sql(f"CREATE OR REPLACE VIEW {_version_view_name(root)} AS {union_sql}")
    placeholder_location = literal(new_scratch_path(spark, "database"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {placeholder_location}"
    )
    for table_name in STORE_SCHEMAS:
        spark.sql(
            f"""
            CREATE VIEW {quoted_db}.{table_name} AS
            SELECT {", ".join(get_store_columns(table_name))} FROM {_version_view_name(root)} WHERE part_of = '{table_name}'"""
        )


def publish_version(spark: SparkSession, root: str, find_table: TableFinder) -> None:
    """Point all of the store's databases in this session's catalog at the given table versions."""
    if spark.catalog.tableExists(_version_view_name(root)):
        spark.sql(
            f"ALTER VIEW {_version_view_name(root)} AS {_build_union_sql(spark, find_table)}"
        )


def _version_view_name(root: str) -> str:
    return f"{FILES_DATABASE}.store_{short_digest(root)}"


def _build_union_sql(spark: SparkSession, find_table: TableFinder) -> str:
    if missing := [name for name in STORE_SCHEMAS if find_table(name) is None]:
        raise ValueError(
            f"a store that is open to SQL needs the tables {', '.join(missing)}"
        )
    selects = []
    for name in STORE_SCHEMAS:
        columns = ", ".join(
            (
                column
                if column in get_store_columns(name)
                else f"CAST(NULL AS {data_type}) AS {column}"
            )
            for column, data_type in _ALL_COLUMNS.items()
        )
        selects.append(
            f"SELECT '{name}' AS part_of, {columns} FROM ({find_table(name).query(spark)})"
        )
    return " UNION ALL ".join(selects)


def _drop_database(spark: SparkSession, quoted_db: str) -> None:
    """Drop the database's views, and the database itself only if this application created it.

    Dropping a database deletes its directory, so one created elsewhere is only emptied.
    """
    relations, views = (
        {
            row[1]
            for row in spark.sql(f"SHOW {object_type} IN {quoted_db}").collect()
            if not row.isTemporary
        }
        for object_type in ("TABLES", "VIEWS")
    )
    if tables := relations - views:
        raise ValueError(
            f"the database {quoted_db} holds the tables {', '.join(sorted(tables))}"
        )
    for view in views:
        spark.sql(f"DROP VIEW {quoted_db}.`{view}`")
    location = unquote(urlparse(spark.catalog.getDatabase(quoted_db).locationUri).path)
    if location.startswith(f"{urlparse(get_checkpoint_dir(spark)).path}/database-"):
        spark.sql(f"DROP DATABASE {quoted_db}")
