"""Row numbers and running aggregates that avoid single-task processing of a table or skewed group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import group_key, prepare_lookup, split_large_groups
from scoopflow.workspace import materialize, materialize_with_metrics

# Maximum group size to process in a single window partition.
MAX_WINDOW_ROWS = 100_000

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, starting at ``after + 1``.

    Each range partition is numbered independently; only its row count is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = with_sql_columns(
        sorted_df, _range="spark_partition_id()", _place="monotonically_increasing_id()"
    )
    indexed_df, metrics = materialize_with_metrics(indexed_df, last_range="max(_range)")
    max_partition_id = metrics["last_range"] or 0
    partition_sizes = (
        dict(indexed_df.groupBy("_range").count().collect()) if max_partition_id else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(max_partition_id)),
        initial=after + 1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    return with_sql_columns(
        indexed_df, **{output_col: f"{offset_expr} + _place % {2**33}"}
    ).drop("_range", "_place")


def exact_median(df: DataFrame, value_col: str, key_col: str) -> float | None:
    """Return the exact median of a column that contains no nulls.

    The built-in median collects every distinct value in one task. Here, the unique ``key_col``
    breaks ties so that equal values can be spread across partitions.
    """
    ranked_df = number_rows(
        df.select(value_col, key_col), [value_col, key_col], "_rank"
    )
    middle_df = ranked_df.where(f"abs(2 * _rank - {ranked_df.count() + 1}L) <= 1")
    return summarize(middle_df, median=f"avg({value_col})").first().median


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of non-null ``value_col`` per group, including the current row."""
    merge_template = "{here} + coalesce({earlier}, 0)"
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        value_col,
        output_col,
        "sum({})",
        _FRAME_THROUGH_CURRENT_ROW,
        merge_template,
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` in the group strictly before the current row."""
    merge_template = "coalesce({here}, {earlier})"
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        value_col,
        output_col,
        "last({}, true)",
        _FRAME_BEFORE_CURRENT_ROW,
        merge_template,
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    agg_template: str,
    frame: str,
    merge_template: str,
) -> DataFrame:
    """Add a running aggregate per group, handling skewed groups separately.

    Small groups use a regular window. Large groups are range-partitioned by the sort order; each
    partition computes its own window and merges in the aggregate of the preceding partitions.
    """
    order_clause = ", ".join(order_by)

    def build_window_expr(partition_by: str, window_frame: str) -> str:
        window = f"PARTITION BY {partition_by} ORDER BY {order_clause} {window_frame}"
        return f"{agg_template.format(value_col)} OVER ({window})"

    small_groups_df, large_groups_df = split_large_groups(df, keys, MAX_WINDOW_ROWS)
    result_df = with_sql_columns(
        small_groups_df, **{output_col: build_window_expr(", ".join(keys), frame)}
    )
    if large_groups_df is None:
        return result_df

    partitioned_df = large_groups_df.select("*", group_key(keys)).repartitionByRange(
        *keys, *order_by
    )
    partitioned_df = materialize(
        with_sql_columns(partitioned_df, _range="spark_partition_id()")
    )
    partial_df = with_sql_columns(
        partitioned_df,
        _here=build_window_expr("_group, _range", frame),
        _through=build_window_expr("_group, _range", _FRAME_THROUGH_CURRENT_ROW),
    )
    partition_aggs_df = summarize(
        partial_df.groupBy("_group", "_range"),
        _end=f"max_by(_through, struct({order_clause}))",
    )
    prefix_expr = f"{agg_template.format('_end')} OVER (PARTITION BY _group ORDER BY _range {_FRAME_BEFORE_CURRENT_ROW})"
    prefix_df = prepare_lookup(
        with_sql_columns(partition_aggs_df, _earlier=prefix_expr)
    )
    merged_df = with_sql_columns(
        partial_df.join(prefix_df, ["_group", "_range"]),
        **{output_col: merge_template.format(here="_here", earlier="_earlier")},
    )
    return result_df.unionByName(merged_df.select(result_df.columns))
