"""Mine hard negatives for contrastive training: negatives that score close to a positive.

A negative that scores as high as a positive is probably mislabelled, and one far below gives no
training signal, so negatives are taken from a band below each positive's score. The search is
exact: every anchor is scored against every row, using the lookup tables in ``bit_planes``.

Anchors and rows are hash-partitioned by id into blocks of bounded size. Each pair of blocks is one
task, which emits only its top few rows per anchor. Neither side is broadcast or collected, and a
label or vector shared by most rows does not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from scoopflow.functions.sql import with_sql_columns, with_sql_columns_once, summarize
from scoopflow.llm.batches import map_batches
from scoopflow.llm.bit_planes import SubsetSumTables, pack_planes
from scoopflow.workspace import save_iteration, save_table

# A task holds about this many anchors and this many rows, and scores a tile of anchors at a time.
BLOCK_ROWS = 20_000
ANCHORS_PER_TILE = 256

_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("anchor_id", "positive_id", "positive_score", "id", "score"), pa.int64()
    )
)
_BLOCK_KEYS = ["anchor_block", "row_block"]


@dataclass(frozen=True)
class MiningConfig:
    """Sample counts, the score band in percent of a positive's score, and quantization scale."""

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, rules: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets for ``anchors``. Both inputs have ``vec_id``, ``label`` and ``embedding``.

    Components are multiplied by ``scale`` and rounded down, and a row's score is its integer inner
    product with the anchor. Rows are ranked by descending score, then ascending id. An anchor's
    positives are its top rows with the same label and a different id. Each positive is paired with
    the top rows of other labels within its score band, bounds included. The output has
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Fewer triplets are returned if too few rows qualify.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Rows
    are deduplicated by id, keeping the first by label and vector. Shorter vectors are zero-padded,
    and scores are clamped to the bigint range. Other columns are ignored, and empty input returns
    no rows.
    """
    packed = map_batches(pack_planes, "vector", "n_planes INT, planes BINARY").alias(
        "packed"
    )
    rows = _quantize_embeddings(rows, rules.scale).select("vec_id", "label", packed)
    rows, n_rows = save_iteration(rows.select("vec_id", "label", "packed.*"))
    anchors, n_anchors = save_iteration(_quantize_embeddings(anchors, rules.scale))
    grid = n_anchors // BLOCK_ROWS + 1, n_rows // BLOCK_ROWS + 1

    positive_candidates = _search_block_pairs(
        anchors, rows, grid, lambda *blocks: _select_positives(*blocks, rules)
    )
    positives = summarize(
        _first(positive_candidates, rules.n_positives, "anchor_id").groupBy(
            "anchor_id"
        ),
        positives="collect_list(struct(id, score))",
    )
    matched_anchors = save_table(
        anchors.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    )
    negative_candidates = _search_block_pairs(
        matched_anchors, rows, grid, lambda *blocks: _select_negatives(*blocks, rules)
    )
    return _first(
        negative_candidates, rules.n_negatives, "anchor_id, positive_id"
    ).selectExpr(
        *("anchor_id", "positive_id", "rank", "id AS negative_id"),
        *("positive_score", "score AS negative_score"),
    )


def _quantize_embeddings(rows: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id``, ``label`` and the quantized ``vector`` of valid, deduplicated rows."""
    scaled = with_sql_columns_once(
        rows.select("vec_id", "label", "embedding").dropna(),
        scaled=f"transform(embedding, x -> {scale} * DOUBLE(x))",
    )
    # Spark's floor returns a bigint. Doubles too large for one are already integers.
    vector = f"transform(scaled, x -> IF(abs(x) < {2**53}D, DOUBLE(floor(x)), x))"
    valid_rows = scaled.where("forall(scaled, x -> abs(x) < DOUBLE('inf'))").selectExpr(
        "BIGINT(vec_id)", "label", f"{vector} AS vector"
    )
    row_number = "row_number() OVER (PARTITION BY vec_id ORDER BY label, vector)"
    return with_sql_columns(valid_rows, turn=row_number).where("turn = 1").drop("turn")


def _search_block_pairs(
    anchors: DataFrame,
    rows: DataFrame,
    grid: tuple[int, int],
    select_fn: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``select_fn`` to every pair of an anchor block and a row block."""
    block_counts = dict(zip(_BLOCK_KEYS, grid))

    def assign_blocks(side: DataFrame, block_key: str, other_key: str) -> DataFrame:
        bucketed = with_sql_columns(
            side, **{block_key: f"pmod(xxhash64(vec_id), {block_counts[block_key]})"}
        )
        return with_sql_columns(
            bucketed,
            **{other_key: f"explode(sequence(0L, {block_counts[other_key] - 1}L))"},
        )

    def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        batches = (
            select_fn(anchor_block, row_block)
            if len(anchor_block) and len(row_block)
            else []
        )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA).combine_chunks()

    sides = assign_blocks(anchors, *_BLOCK_KEYS), assign_blocks(
        rows, *_BLOCK_KEYS[::-1]
    )
    # Block pairs are small but compute-heavy, so Spark would coalesce them into too few tasks.
    n_tasks = min(
        2 * grid[0] * grid[1], 16 * rows.sparkSession.sparkContext.defaultParallelism
    )
    left, right = (
        side.repartition(n_tasks, *_BLOCK_KEYS).groupBy(_BLOCK_KEYS) for side in sides
    )
    return left.cogroup(right).applyInArrow(search, from_arrow_schema(_RESULT_SCHEMA))


def _first(candidates: DataFrame, n: int, partition_by: str) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, id)"
    return with_sql_columns(candidates, rank=rank).where(f"rank <= {n}")


def _select_positives(
    anchors: pa.Table, rows: pa.Table, rules: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for tile, ids, scores, same_label in _score_tiles(
        anchors, rows, own_labels_only=True
    ):
        anchor_ids = tile["vec_id"].to_numpy()
        eligible = same_label & (anchor_ids[:, None] != ids)
        for anchor_idx, row_idx in _top_n_per_row(scores, eligible, rules.n_positives):
            nulls = pa.nulls(len(row_idx))
            columns = [
                anchor_ids[anchor_idx],
                nulls,
                nulls,
                ids[row_idx],
                scores[anchor_idx, row_idx],
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _select_negatives(
    anchors: pa.Table, rows: pa.Table, rules: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for tile, ids, scores, same_label in _score_tiles(
        anchors, rows, own_labels_only=False
    ):
        anchor_idx = pc.list_parent_indices(tile["positives"]).to_numpy()
        positive_ids, positive_scores = map(
            np.asarray, tile["positives"].flatten().flatten()
        )
        exact_scores, limits = positive_scores.astype(object)[:, None], np.iinfo(
            scores.dtype
        )
        bounds = (
            -(-exact_scores * rules.least_percent // 100),
            exact_scores * rules.most_percent // 100,
        )
        low, high = (
            bound.clip(limits.min, limits.max).astype(scores.dtype) for bound in bounds
        )
        anchor_ids = tile["vec_id"].to_numpy()[anchor_idx]
        for chunk in np.array_split(np.arange(len(anchor_idx)), rules.n_positives):
            chunk_scores = scores[anchor_idx[chunk]]
            eligible = (
                ~same_label[anchor_idx[chunk]]
                & (low[chunk] <= chunk_scores)
                & (chunk_scores <= high[chunk])
            )
            for pair_idx, row_idx in _top_n_per_row(
                chunk_scores, eligible, rules.n_negatives
            ):
                pair_columns = (
                    column[chunk[pair_idx]]
                    for column in (anchor_ids, positive_ids, positive_scores)
                )
                yield pa.record_batch(
                    [*pair_columns, ids[row_idx], chunk_scores[pair_idx, row_idx]],
                    schema=_RESULT_SCHEMA,
                )


def _score_tiles(
    anchors: pa.Table, rows: pa.Table, own_labels_only: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield anchor tiles with a batch of ascending row ids, their scores, and a same-label mask.

    Anchors are sorted by label before tiling, so each tile has few distinct labels. Rows are
    batched by the shape of their bit planes.
    """
    anchors, rows = anchors.sort_by("label"), rows.sort_by("vec_id")
    distinct_labels = anchors["label"].unique()
    anchor_labels, row_labels = (
        pc.index_in(side["label"], distinct_labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    ids = rows["vec_id"].to_numpy()
    shape_groups = list(_group_planes_by_shape(rows))
    for start in range(0, len(anchors), ANCHORS_PER_TILE):
        tile_idx = np.arange(start, min(start + ANCHORS_PER_TILE, len(anchors)))
        tile = pa.concat_batches(anchors.take(tile_idx).to_batches())
        tile_labels = anchor_labels[tile_idx]
        tables = SubsetSumTables(tile["vector"])
        for row_idx, planes in shape_groups:
            row_filter = (
                np.isin(row_labels[row_idx], tile_labels)
                if own_labels_only
                else slice(None)
            )
            if len(selected_idx := row_idx[row_filter]):
                same_label = tile_labels[:, None] == row_labels[selected_idx]
                yield tile, ids[selected_idx], tables.scores(
                    planes[row_filter]
                ), same_label


def _group_planes_by_shape(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = rows["n_planes"].to_numpy(), pc.binary_length(rows["planes"]).to_numpy()
    for n_planes, n_bytes in set(zip(*(size.tolist() for size in sizes))):
        row_idx = np.flatnonzero((sizes[0] == n_planes) & (sizes[1] == n_bytes))
        flat_planes = np.frombuffer(
            b"".join(rows["planes"].take(row_idx).to_pylist()), np.uint8
        )
        yield row_idx, flat_planes.reshape(len(row_idx), n_planes, n_bytes // n_planes)


def _top_n_per_row(
    scores: np.ndarray, eligible: np.ndarray, n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column indices of each row's top ``n`` eligible scores, leftmost on ties."""
    sentinel = np.iinfo(scores.dtype).min
    remaining = np.where(eligible, scores, sentinel)
    row_idx = np.arange(len(scores))
    for _ in range(n):
        best_cols = remaining.argmax(axis=1)
        found = remaining[row_idx, best_cols] > sentinel
        remaining[row_idx, best_cols] = sentinel
        yield row_idx[found], best_cols[found]
