"""Time travel for a store, and row-level changes between two of its versions.

Data directories are immutable, so those shared by both versions are skipped. After an append only
the new rows are read, and after an edit of a partitioned table only the affected ranges are.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from scoopflow.model import ORDER_TABLES, PRIMARY_KEYS, STORE_SCHEMAS, get_store_columns
from scoopflow.operators.differences import diff_rows, drop_unchanged_buckets
from scoopflow.sources.store import Store
from scoopflow.sources.tables import Table
from scoopflow.workspace import run_concurrently


class _PinnedStore(Store):
    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self._pinned = version
        super().__init__(spark, root)

    def _latest_version(self) -> int:
        return super()._latest_version() if self._pinned is None else self._pinned


def open_version(store: Store, version: int) -> Store:
    """Open the store as of ``version``. If a newer version exists, committing requires a fork."""
    if not 0 <= version <= store.version:
        raise ValueError(
            f"{store.root} has the versions 0 to {store.version}, not {version}"
        )
    return _PinnedStore(store.spark, store.root, version)


def table_changes(old_store: Store, new_store: Store, table_name: str) -> DataFrame:
    """Compare two versions of one of the eleven store tables by primary key, using ``diff_rows``.

    Only net changes are returned. Rows that were inserted and then deleted, or only moved by
    compaction or a layout change, are omitted. A key change appears as a delete and an insert.
    """
    spark = new_store.spark
    primary_key = PRIMARY_KEYS[table_name]
    empty_table = new_store.new_table(table_name, STORE_SCHEMAS[table_name])
    old, new = (
        old_store.table(table_name) or empty_table,
        new_store.table(table_name) or empty_table,
    )
    old, new = _exclude_shared_paths(old, new), _exclude_shared_paths(new, old)
    if not old.paths and not new.paths:
        schema = f"change STRING, n_copies BIGINT, {STORE_SCHEMAS[table_name]}"
        return spark.createDataFrame([], schema).limit(0)
    before, after = (
        table.read(spark).select(get_store_columns(table_name)) for table in (old, new)
    )
    if old.paths and new.paths:
        before, after = drop_unchanged_buckets(before, after, primary_key[0])
    return diff_rows(before, after, primary_key)


def order_change_feed(old_store: Store, new_store: Store) -> DataFrame:
    """Return the changes to orders, order lines and deliveries, tagged with ``table_name``.

    Columns that do not belong to a row's source table are null.
    """

    def get_tagged_changes(name: str) -> DataFrame:
        return table_changes(old_store, new_store, name).selectExpr(
            f"'{name}' AS table_name", "*"
        )

    feeds = run_concurrently(
        new_store.spark, *(partial(get_tagged_changes, name) for name in ORDER_TABLES)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)


def _exclude_shared_paths(table: Table, other: Table) -> Table:
    return replace(table, paths=sorted(set(table.paths) - set(other.paths)))
