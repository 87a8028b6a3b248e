"""Diff two versions of a table, with support for duplicate rows, duplicate keys and nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import group_key, prepare_lookup
from scoopflow.operators.key_sets import KeySet
from scoopflow.workspace import materialize

# Integer keys are bucketed into ranges of consecutive ids. Other key types are hash-bucketed.
IDS_PER_BUCKET = 32
NUM_HASH_BUCKETS = 2**16


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct added or removed row, prefixed with ``change`` and ``n_copies`` columns.

    If a key has both removed and added rows, they are labeled ``update_before`` and
    ``update_after``. All other changes are an ``insert`` or a ``delete``. Comparisons are
    null-safe, including on keys.
    """
    delta_df = summarize(
        _union_with_sign(before_df, after_df).groupBy(after_df.columns),
        _gain="sum(_sign)",
    )
    delta_df = materialize(delta_df.where("_gain <> 0")).select("*", group_key(keys))
    update_flags_df = summarize(
        delta_df.groupBy("_group"), _is_update="min(_gain) < 0 AND max(_gain) > 0"
    )
    change_type_expr = """CASE
        WHEN _is_update THEN IF(_gain > 0, 'update_after', 'update_before')
        ELSE IF(_gain > 0, 'insert', 'delete')
    END"""
    return delta_df.join(
        prepare_lookup(update_flags_df.where("_is_update")), "_group", "left"
    ).selectExpr(
        f"{change_type_expr} AS change", "abs(_gain) AS n_copies", *after_df.columns
    )


def drop_unchanged_buckets(
    before_df: DataFrame, after_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Drop unchanged ``key_col`` buckets from both versions, so that their rows are never shuffled.

    Each bucket's 128-bit checksum is a sum of row hashes, so it is partially aggregated map-side.
    A bucket whose checksum overflows is treated as changed.
    """
    is_integral = isinstance(after_df.schema[key_col].dataType, IntegralType)
    range_bucket = f"{key_col} DIV {IDS_PER_BUCKET}"
    hash_bucket = f"pmod(xxhash64({key_col}), {NUM_HASH_BUCKETS})"
    bucket_expr = f"coalesce({range_bucket if is_integral else hash_bucket}, 0L)"
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in after_df.columns)
    hash_exprs = {
        f"_hash_{seed}": f"xxhash64({seed}, {hash_inputs})" for seed in (0, 1)
    }
    hash_halves = [
        f"({name} {bit_op})"
        for name in hash_exprs
        for bit_op in (">> 32", f"& {2**32 - 1}")
    ]
    checksums_match = " AND ".join(
        f"try_sum(_sign * {half}) <=> 0" for half in hash_halves
    )

    hashed_df = with_sql_columns(
        _union_with_sign(before_df, after_df), _lot=bucket_expr, **hash_exprs
    )
    buckets_df = summarize(hashed_df.groupBy("_lot"), agree=checksums_match)
    changed_buckets = KeySet(buckets_df.where("NOT agree").select("_lot"))
    before_df, after_df = (
        changed_buckets.matching(with_sql_columns(df, _lot=bucket_expr))
        for df in (before_df, after_df)
    )
    return before_df.drop("_lot"), after_df.drop("_lot")


def _union_with_sign(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return with_sql_columns(after_df, _sign="1L").unionByName(
        with_sql_columns(before_df, _sign="-1L")
    )
