"""Helpers for mitigating skew in joins and aggregations, and for bounding broadcast size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from scoopflow.workspace import materialize_with_metrics

BROADCAST_BYTES_CONF = "spark.scoopflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

SPLIT_BYTES = 128 * 2**20
ROWS_PER_TASK = 500_000

# Maximum number of hot keys that ``join_with_hot_keys`` handles with a broadcast join.
MAX_HOT_KEYS = 100_000


def spread(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan too small to have one split per core. Larger scans are left unchanged."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_bytes = scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        scan_df.repartition(n_cores, *keys)
        if n_bytes < n_cores * SPLIT_BYTES
        else scan_df
    )


def repartition_across_cores(rows: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce.

    Uses one partition per core, or more if ``n_rows`` indicates that they would be too large.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, n_rows // ROWS_PER_TASK), *keys)


def repartition_for_sort(rows: DataFrame, *keys: str, n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` narrow rows for a sort, unless there are few rows per core.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count.
    Sorting narrow rows takes many times that much memory, so partition by row count instead.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(rows, *keys, n_rows=n_rows)
        if n_rows > n_cores * ROWS_PER_TASK
        else rows
    )


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Prepare a derived table for a join with a large, possibly skewed DataFrame.

    The table is materialized and gets a broadcast hint if its estimated size is within the limit.
    Otherwise both join sides are plain shuffles, which lets adaptive query execution (AQE) split
    skewed partitions; it cannot do so for a join that reads directly from an aggregation.
    """
    return materialize_with_broadcast_hint(table)[0]


def prepare_filtered_lookup(
    table: DataFrame, probe_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prepare a lookup from the rows of a large table whose ``keys`` appear in ``probe_df``.

    A direct outer join would shuffle the whole table, however small ``probe_df`` is.
    """
    return prepare_lookup(
        table.join(probe_df.select(*keys).distinct(), list(keys), "left_semi")
    )


def join_with_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, uses: str
) -> DataFrame:
    """Inner-join ``rows`` to a table that is unique on ``key`` and has key frequencies in ``uses``.

    If the table is too large to broadcast, only its hot keys are broadcast. Rows with those keys
    are never shuffled, and no shuffled key can account for over ``1 / MAX_HOT_KEYS`` of the rows.
    """
    table, _, is_broadcast = materialize_with_broadcast_hint(table)
    if is_broadcast:
        return rows.join(table, key)
    hot_keys_df = prepare_lookup(table.orderBy(F.desc(uses)).limit(MAX_HOT_KEYS))
    cold_joined_df = rows.join(hot_keys_df, key, "left_anti").join(table, key)
    return rows.join(hot_keys_df, key).unionByName(cold_joined_df)


def left_join_salting_nulls(
    rows: DataFrame, table: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Left-join on a string ``key`` that is often null, salting the null keys with ``salt_col``.

    A plain shuffle join sends all null-key rows to one task, even though none of them can match.
    """
    salted_key = F.expr(f"coalesce('+' || {key}, '-' || {salt_col})")
    lookup_df = table.selectExpr(f"'+' || {key} AS _key", f"* EXCEPT ({key})")
    return (
        rows.withColumn("_key", salted_key).join(lookup_df, "_key", "left").drop("_key")
    )


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_group_size`` and larger groups (``None`` if none)."""
    large_counts_df = rows.groupBy(*keys).count().where(f"count > {max_group_size}")
    large_keys_df, n_large_groups, _ = materialize_with_broadcast_hint(
        large_counts_df.select(group_key(keys))
    )
    if not n_large_groups:
        return rows, None
    keyed_df = rows.select("*", group_key(keys))
    return (
        keyed_df.join(large_keys_df, "_group", "left_anti").drop("_group"),
        keyed_df.join(large_keys_df, "_group", "left_semi").drop("_group"),
    )


def group_key(keys: Sequence[str]) -> Column:
    """Pack ``keys`` into a ``_group`` struct for null-safe joins that match groupBy semantics."""
    return F.struct(*keys).alias("_group")


def materialize_with_broadcast_hint(table: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the materialized table, its row count and whether it has a broadcast hint."""
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    size_exprs = [str(8 * (len(table.schema) + 1))] + [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0L)"
        for field in table.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    table, metrics = materialize_with_metrics(
        table, n_rows="count(*)", n_bytes=f"sum({' + '.join(size_exprs)})"
    )
    can_broadcast = (metrics["n_bytes"] or 0) <= max_broadcast_bytes(table.sparkSession)
    return (
        F.broadcast(table) if can_broadcast else table,
        metrics["n_rows"],
        can_broadcast,
    )


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the configured size limit for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
