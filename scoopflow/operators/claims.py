"""Greedy, order-dependent deduplication across multiple unique keys.

Inserting rows one at a time into a table with two unique keys differs from deduplicating on each
key: a row rejected on one key leaves its other key available to a later row, so whether a row is
accepted can depend on a chain of earlier rows.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.operators.balance import (
    repartition_across_cores,
    prepare_lookup,
    split_large_groups,
)
from scoopflow.operators.graph import connected_components
from scoopflow.operators.ordered import number_rows
from scoopflow.workspace import (
    run_concurrently,
    materialize_with_metrics,
    save_iteration,
    save_table,
)

# Inputs up to this many rows are resolved in one task, without finding independent groups first.
SINGLE_RANGE_ROWS = 20_000
# Maximum number of rows from one group that a task holds in memory.
RANGE_ROWS = 1_000_000


def greedy_deduplicate(df: DataFrame, order_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows that share none of their ``keys`` with an earlier accepted row.

    ``order_col`` must be a unique, non-null bigint; null keys never conflict. Rows that are the
    first occurrence of all their keys are accepted and rows that conflict with them are rejected,
    which eliminates most hot keys. The rest are split into connected components that share no key
    and are resolved in parallel in one pass. Only components too large for a single task are
    processed sequentially, one range at a time.
    """
    columns = df.columns
    df, metrics = materialize_with_metrics(df, n_rows="count(*)")
    if metrics["n_rows"] <= SINGLE_RANGE_ROWS:
        return _resolve_partition_conflicts(df.coalesce(1), order_col, keys)

    first_cols = [f"_first_{key}" for key in keys]
    annotated_df = save_table(_with_first_occurrences(df, order_col, keys))
    is_first = " AND ".join(
        f"coalesce({first_col} = {order_col}, true)" for first_col in first_cols
    )
    first_rows_df = annotated_df.where(is_first)
    pending_df = annotated_df.where(f"NOT ({is_first})")
    pending_df, n_pending = save_iteration(
        _drop_conflicting_rows(pending_df, first_rows_df, first_cols)
    )

    first_ids_expr = f"array_compact(array({', '.join(first_cols)}))"
    components_df = connected_components(
        pending_df.selectExpr(f"{order_col} a", f"explode({first_ids_expr}) b")
    )
    labeled_df = pending_df.join(
        components_df.toDF(order_col, "_group_id"), order_col, "left"
    )
    labeled_df = save_table(
        with_sql_columns(labeled_df, _group_id=f"coalesce(_group_id, {order_col})")
    )
    small_groups_df, large_groups_df = split_large_groups(
        labeled_df, ["_group_id"], RANGE_ROWS
    )
    partitioned_df = repartition_across_cores(
        small_groups_df, "_group_id", n_rows=n_pending
    )
    accepted_dfs = [
        first_rows_df,
        _resolve_partition_conflicts(partitioned_df, order_col, first_cols),
    ]
    if large_groups_df is not None:
        accepted_dfs += _resolve_ranges_sequentially(
            large_groups_df, order_col, first_cols
        )
    return reduce(
        DataFrame.union, (accepted_df.select(columns) for accepted_df in accepted_dfs)
    )


def _with_first_occurrences(
    df: DataFrame, order_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``_first_<key>``: the lowest ``order_col`` per key value, or null if not duplicated."""

    def find_duplicate_values(key: str) -> DataFrame:
        grouped = df.where(f"{key} IS NOT NULL").groupBy(key)
        counts_df = summarize(
            grouped, n_claims="count(*)", **{f"_first_{key}": f"min({order_col})"}
        )
        return prepare_lookup(counts_df.where("n_claims > 1").drop("n_claims"))

    annotated_df = df
    lookup_dfs = run_concurrently(
        df.sparkSession, *[partial(find_duplicate_values, key) for key in keys]
    )
    for key, lookup_df in zip(keys, lookup_dfs):
        annotated_df = annotated_df.join(lookup_df, key, "left")
    return annotated_df


def _drop_conflicting_rows(
    df: DataFrame, accepted_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for key in keys:
        df = df.join(accepted_df.select(key), key, "left_anti")
    return df


def _resolve_ranges_sequentially(
    df: DataFrame, order_col: str, keys: Sequence[str]
) -> list[DataFrame]:
    """Return the accepted rows per range. The input is written once; each step reads its range."""
    numbered_df, n_rows = save_iteration(number_rows(df, [order_col], "_turn"))
    accepted_dfs = []
    for start in range(0, n_rows, RANGE_ROWS):
        range_df = numbered_df.where(
            f"_turn > {start}L AND _turn <= {start + RANGE_ROWS}L"
        )
        if accepted_dfs:
            range_df = _drop_conflicting_rows(
                range_df, reduce(DataFrame.unionByName, accepted_dfs), keys
            )
        accepted_dfs.append(
            save_table(
                _resolve_partition_conflicts(range_df.repartition(1), order_col, keys)
            )
        )
    return accepted_dfs


def _resolve_partition_conflicts(
    df: DataFrame, order_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the accepted rows of each partition. Conflicting rows must share a partition."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.concat_batches(batches).sort_by(order_col)
        n_rows, encoded_keys = len(table), []
        for key_index, key in enumerate(keys):
            codes = table[key].dictionary_encode().indices.fill_null(-1).to_numpy()
            # Give each null a unique code, and each key column a disjoint range of codes.
            filled_codes = np.where(codes < 0, n_rows + np.arange(n_rows), codes)
            encoded_keys.append((filled_codes + 2 * n_rows * key_index).tolist())
        is_used = bytearray(2 * n_rows * len(keys))
        is_accepted = np.zeros(n_rows, bool)
        for row_index, row_codes in enumerate(zip(*encoded_keys)):
            if not any(map(is_used.__getitem__, row_codes)):
                is_accepted[row_index] = True
                for code in row_codes:
                    is_used[code] = True
        yield table.filter(is_accepted)

    return df.mapInArrow(deduplicate_partition, df.schema)
