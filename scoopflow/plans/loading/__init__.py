"""Load catalogs, branches, people and orders into the store.

Every load is idempotent, runs as a single commit, and quarantines rejected rows in a
``rejected_*`` table along with the rejection reason.
"""
