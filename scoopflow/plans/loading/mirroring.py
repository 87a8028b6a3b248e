"""Incrementally sync the store to a relational database.

The database records the mirrored store version in the same transaction that applies the changes.
Status changes, moves, deletes and key changes are therefore applied exactly once, without reading
any data rows back from the database.

Key constraints hold after every statement. Rows to be deleted or updated first release their
unique names so that other rows can reuse them. Parent rows are then written before their children
and deleted after them.
"""

import uuid
from contextlib import ExitStack
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns
from scoopflow.model import PRIMARY_KEYS, STORE_SCHEMAS
from scoopflow.plans.loading.relational import (
    SHORT_TEXTS,
    UNIQUE_KEYS,
    create_tables,
    key_of,
    with_digests,
)
from scoopflow.sources.database import Database, staged_values
from scoopflow.sources.store import Store, create_scratch_store
from scoopflow.sources.tables import short_digest
from scoopflow.sources.versions import open_version, table_changes
from scoopflow.workspace import run_concurrently, materialize_with_metrics

VERSIONS_TABLE = "mirrored_versions"


class _ChangeType(IntEnum):
    """Change type of a staged row. Member names match the values of the ``change`` column."""

    INSERT = 0
    UPDATE_AFTER = 1
    UPDATE_BEFORE = 2
    DELETE = 3


def mirror_store(database: Database, store: Store) -> DataFrame:
    """Atomically sync the database's eleven tables to the store's current version.

    Returns ``n_inserted``, ``n_updated`` and ``n_deleted`` per ``table_name``. The first run is a
    full load, and a rerun is a no-op. A run fails without applying changes if the database mirrors
    a different store, is missing a row to update or delete, or already contains a row to insert.
    """
    if missing := [name for name in STORE_SCHEMAS if name not in store]:
        raise ValueError(
            f"a store that is mirrored needs the tables {', '.join(missing)}"
        )
    create_tables(database)
    mirrored = _get_mirrored_version(database, store)
    tasks = (partial(_changed_rows, mirrored, store, table) for table in STORE_SCHEMAS)
    changes = dict(zip(STORE_SCHEMAS, run_concurrently(store.spark, *tasks)))

    key_releases, upserts, deletes = [], [], []
    with ExitStack() as stack:
        for table, (rows, counts) in changes.items():
            if not any(counts.values()):
                continue
            sql = _SyncStatements(
                table, stack.enter_context(database.staged(table, rows)), rows
            )
            database.execute(sql.index())
            if table in UNIQUE_KEYS:
                old_row_types = _ChangeType.UPDATE_BEFORE, _ChangeType.DELETE
                key_releases += [
                    (sql.update(change_type), counts[change_type])
                    for change_type in old_row_types
                ]
            upserts.append((sql.insert(), counts[_ChangeType.INSERT]))
            upserts.append(
                (sql.update(_ChangeType.UPDATE_AFTER), counts[_ChangeType.UPDATE_AFTER])
            )
            deletes.insert(0, (sql.delete(), counts[_ChangeType.DELETE]))
        version_insert = f"INSERT INTO {VERSIONS_TABLE} VALUES ({store.version}, {_version_fingerprint(store)})"
        statements = [
            *key_releases,
            *upserts,
            *deletes,
            (version_insert, int(store.version > mirrored.version)),
        ]
        rows_by_statement = {
            statement: n_rows for statement, n_rows in statements if n_rows
        }
        database.execute(*rows_by_statement, expected=list(rows_by_statement.values()))

    reported_types = _ChangeType.INSERT, _ChangeType.UPDATE_AFTER, _ChangeType.DELETE
    return store.spark.createDataFrame(
        [
            (table, *(counts[change_type] for change_type in reported_types))
            for table, (_, counts) in changes.items()
        ],
        "table_name STRING, n_inserted BIGINT, n_updated BIGINT, n_deleted BIGINT",
    )


class _SyncStatements:
    """Builds the SQL statements that apply a staging table's rows, one change type at a time."""

    def __init__(self, table: str, staged: str, rows: DataFrame):
        self._table = table
        self._staged = staged
        self._key = key_of(table)
        self._values = staged_values(rows.drop("step").columns, SHORT_TEXTS)

    def index(self) -> str:
        return f"CREATE INDEX {self._staged}_keys ON {self._staged} ({', '.join(self._key)}, step)"

    def insert(self) -> str:
        return f"""
            INSERT INTO {self._table} ({", ".join(self._values)})
            SELECT {", ".join(self._values.values())} FROM {self._staged} s
            WHERE s.step = {_ChangeType.INSERT}"""

    def update(self, change_type: _ChangeType) -> str:
        key_columns = {*PRIMARY_KEYS[self._table], *self._key}
        assignments = (
            f"{name} = (SELECT {value} {self._own_row(change_type)})"
            for name, value in self._values.items()
            if name not in key_columns
        )
        return f"UPDATE {self._table} SET {', '.join(assignments)} WHERE {self._is_staged(change_type)}"

    def delete(self) -> str:
        return f"DELETE FROM {self._table} WHERE {self._is_staged(_ChangeType.DELETE)}"

    def _own_row(self, change_type: _ChangeType) -> str:
        join_condition = " AND ".join(
            f"s.{name} = {self._table}.{name}" for name in self._key
        )
        return (
            f"FROM {self._staged} s WHERE {join_condition} AND s.step = {change_type}"
        )

    def _is_staged(self, change_type: _ChangeType) -> str:
        """Return a predicate matching target rows that have a staged change of this type.

        The ``IN`` clause lets the database look up the staged keys instead of scanning the target.
        """
        staged_keys = (
            f"SELECT {self._key[0]} FROM {self._staged} WHERE step = {change_type}"
        )
        return f"{self._key[0]} IN ({staged_keys}) AND EXISTS (SELECT 1 {self._own_row(change_type)})"


def _get_mirrored_version(database: Database, store: Store) -> Store:
    if not database.has_table(VERSIONS_TABLE):
        columns = "version BIGINT PRIMARY KEY, signature BIGINT NOT NULL"
        database.execute(f"CREATE TABLE {VERSIONS_TABLE} ({columns})")
    (version,) = database.numbers(f"SELECT MAX(version) FROM {VERSIONS_TABLE}")
    if not version:
        return create_scratch_store(store.spark)
    (fingerprint,) = database.numbers(
        f"SELECT signature FROM {VERSIONS_TABLE} WHERE version = {version}"
    )
    if (
        version > store.version
        or _version_fingerprint(mirrored := open_version(store, version)) != fingerprint
    ):
        raise ValueError(
            f"the database shows a version {version} that {store.root} does not have"
        )
    return mirrored


def _version_fingerprint(store: Store) -> int:
    """Hash the table paths relative to the store root.

    Directory names are random, so they identify a version regardless of the store's location.
    """
    paths = (path for name in STORE_SCHEMAS for path in store.table(name).paths)
    return int(
        short_digest(" ".join(path.removeprefix(store.root) for path in paths))[:15], 16
    )


def _changed_rows(
    shown: Store, store: Store, table: str
) -> tuple[DataFrame, dict[_ChangeType, int]]:
    """Return the rows to stage and the row count per change type (the ``step`` column).

    In tables with a unique name, deleted rows and update pre-images get an unused placeholder name.
    """
    when_clauses = " ".join(
        f"WHEN '{change_type.name.lower()}' THEN {change_type}"
        for change_type in _ChangeType
    )
    rows = with_sql_columns(
        table_changes(shown, store, table), step=f"CASE change {when_clauses} END"
    )
    if table in UNIQUE_KEYS:
        column = UNIQUE_KEYS[table][0]
        placeholder = f"'{uuid.uuid4().hex}' || {PRIMARY_KEYS[table][0]}"
        rows = with_sql_columns(
            rows,
            **{
                column: f"IF(step >= {_ChangeType.UPDATE_BEFORE}, {placeholder}, {column})"
            },
        )
    count_exprs = {
        f"n_{change_type}": f"sum(IF(step = {change_type}, n_copies, 0))"
        for change_type in _ChangeType
    }
    rows, metrics = materialize_with_metrics(rows, **count_exprs)
    return with_digests(table, rows, "step"), {
        change_type: metrics[f"n_{change_type}"] or 0 for change_type in _ChangeType
    }
