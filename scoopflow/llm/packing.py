"""Pack documents into fixed-length training sequences with minimal padding.

Each document is first split into full-length chunks and a remainder. Spark counts the chunks by
length, a packing plan is built from that small histogram, and each chunk is assigned to a sequence
by its rank. Ranks come from a range-partitioned sort, so a dominant length does not cause skew.

The plan fills as many sequences as possible with whole chunks. The remaining chunks are
concatenated by exact length, and a chunk that crosses a sequence boundary is split there. For any
length distribution, padding is therefore at most ``MAX_ROUNDING_RATIO`` of every sequence except
the last.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, let, summarize
from scoopflow.llm.packing_plan import plan_layouts
from scoopflow.llm.tokens import ID_BYTES, TokenizerModel
from scoopflow.operators.key_sets import KeySet
from scoopflow.operators.ordered import number_rows
from scoopflow.workspace import save_table

CONTEXT_LENGTH = 4096

# The plan rounds lengths up into size buckets and excludes those with too much rounding overhead.
SIZE_BUCKETS = 512
MAX_ROUNDING_RATIO = 1 / 64

_SLOT_COLUMNS = ("size", "first_place", "last_place", "per_sequence", "first_token")


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerModel, seq_len: int = CONTEXT_LENGTH
) -> DataFrame:
    """Chunk documents and assign ``sequence_id`` and ``offset``, splitting chunks where needed."""
    return pack_chunks(chunk_documents(docs, tokenizer, seq_len), seq_len)


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerModel, seq_len: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize documents and split each into chunks of ``seq_len`` tokens and a remainder.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, binary ``ids``, ``doc_tokens``
    and ``ids_crc32``. Null or empty text encodes to just the end-of-text token. Rows with a null or
    duplicate ``doc_id`` are all chunked. Other columns are ignored, and empty input produces empty
    output.
    """
    encoded_df = docs.select("doc_id", tokenizer.encode("text").alias("all_ids"))
    counted_df = with_sql_columns(
        encoded_df, doc_tokens=f"length(all_ids) DIV {ID_BYTES}"
    )
    chunk_expr = f"""struct(
        start AS start,
        least(doc_tokens - start, {seq_len}) AS length,
        substring(ids, INT(start * {ID_BYTES} + 1), {seq_len * ID_BYTES}) AS ids)"""
    chunks_expr = (
        f"transform(sequence(0L, doc_tokens - 1, {seq_len}L), start -> {chunk_expr})"
    )
    chunks_df = counted_df.selectExpr(
        "doc_id", f"inline({let('ids', 'all_ids', chunks_expr)})", "doc_tokens"
    )
    return with_sql_columns(chunks_df, ids_crc32="crc32(ids)")


def pack_chunks(chunks_df: DataFrame, seq_len: int = CONTEXT_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, replacing any existing values.

    The input needs ``doc_id``, ``start`` and a ``length`` between 1 and ``seq_len``. Sequences are
    numbered from 0 and filled from offset 0 without gaps. Chunks are ordered by length, document ID
    and start, so the result does not depend on partitioning. A split chunk becomes two rows, with
    its ``ids``, if present, divided between them. Other columns are shuffled once, after positions
    are assigned, and only if they are read.
    """
    input_df = chunks_df.drop("sequence_id", "offset")
    staged_df = save_table(
        input_df.selectExpr(
            "monotonically_increasing_id() AS piece_no",
            f"(length * {min(SIZE_BUCKETS, seq_len)}L + {seq_len - 1}) DIV {seq_len} AS size",
            *("length", "doc_id", "start", "struct(*) AS piece"),
        )
    )
    positions_df = save_table(_assign_positions(staged_df.drop("piece"), seq_len))
    unsplit_df = staged_df.join(positions_df.where("overhang <= 0"), "piece_no")
    overflow_df = positions_df.where("overhang > 0")
    to_split_df = (
        KeySet(overflow_df.select("piece_no"))
        .matching(staged_df)
        .join(overflow_df, "piece_no")
    )

    split_expr = """inline(array(
        struct(0L AS skipped, length - overhang AS length, sequence_id, offset),
        struct(length - overhang AS skipped, overhang AS length,
            sequence_id + 1 AS sequence_id, 0L AS offset)))"""
    overrides = {"start": "piece.start + skipped", "length": "length"}
    if "ids" in input_df.columns:
        ids_expr = f"substring(piece.ids, INT(skipped * {ID_BYTES} + 1), INT(length * {ID_BYTES}))"
        overrides |= {"ids": ids_expr, "ids_crc32": f"crc32({ids_expr})"}
    columns = [
        F.expr(overrides[c]) if c in overrides else F.col("piece")[c]
        for c in input_df.columns
    ]
    return unsplit_df.select("piece.*", "sequence_id", "offset").union(
        to_split_df.selectExpr("piece", split_expr).select(
            *columns, "sequence_id", "offset"
        )
    )


def assemble_sequences(
    packed_df: DataFrame, seq_len: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the chunk ``offsets`` and the padded binary ``ids``. A
    sequence is padded to ``seq_len`` unless its length is already a power of two. Chunks with a
    null ``sequence_id``, ``offset``, ``length`` or ``ids`` are dropped. Other columns are ignored,
    and empty input produces empty output.
    """
    grouped_df = summarize(
        packed_df.select("sequence_id", "offset", "length", "ids")
        .dropna()
        .groupBy("sequence_id"),
        n_tokens="sum(length)",
        pieces="sort_array(collect_list(struct(offset, ids)))",
    )
    pad_length_expr = f"IF(bit_count(n_tokens) = 1, 0, {seq_len} - INT(n_tokens))"
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(ID_BYTES, 'little').hex()}', {pad_length_expr}))"
    return grouped_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) || {padding_expr} AS ids",
    )


def _assign_positions(chunks_df: DataFrame, seq_len: int) -> DataFrame:
    """Compute each chunk's sequence, offset and ``overhang`` (tokens past the sequence's end)."""
    length_counts = np.zeros(seq_len + 1, np.int64)
    valid_length = F.expr(f"IF(length BETWEEN 1 AND {seq_len}, length, 0)")
    for length, count in chunks_df.groupBy(valid_length).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces have no length between 1 and {seq_len}"
        )

    slots_df = F.broadcast(_build_slots(chunks_df.sparkSession, length_counts))
    ranked_df = number_rows(
        chunks_df, ["length", "doc_id", "start", "piece_no"], "place"
    )
    slot_offset_expr = f"""IF(per_sequence = 0,
        (place - first_place) * length, (place - first_place) DIV per_sequence * {seq_len})"""
    assigned_df = with_sql_columns(
        ranked_df.join(slots_df, "size").where(
            "place BETWEEN first_place AND last_place"
        ),
        token=f"first_token + {slot_offset_expr}",
    )
    cumsum_expr = f"sum(length) OVER (PARTITION BY token DIV {seq_len} ORDER BY place DESC) - length"
    return with_sql_columns(
        assigned_df, offset=f"IF(per_sequence = 0, token % {seq_len}, {cumsum_expr})"
    ).selectExpr(
        "piece_no",
        f"token DIV {seq_len} AS sequence_id",
        "offset",
        f"offset + length - {seq_len} AS overhang",
    )


def _build_slots(spark: SparkSession, length_counts: np.ndarray) -> DataFrame:
    """Build a lookup table that maps each range of ranks to its starting token offset.

    The number of ranges is bounded by the sequence length. Full layouts take the longest chunks in
    each size bucket, ``per_sequence`` at a time. In the other ranges ``per_sequence`` is 0 and the
    chunks are concatenated.
    """
    seq_len = len(length_counts) - 1
    lengths = np.arange(len(length_counts))
    n_buckets = min(SIZE_BUCKETS, seq_len)
    sizes = -(-lengths * n_buckets // seq_len)
    within_tolerance = lengths * n_buckets >= (1 - MAX_ROUNDING_RATIO) * sizes * seq_len
    max_ranks = np.bincount(sizes, length_counts).cumsum().astype(np.int64)

    slots, token_offset = [], 0
    for layout in plan_layouts(
        np.bincount(sizes, length_counts * within_tolerance).astype(np.int64)
    ):
        if sum(size * count for size, count in layout.sizes.items()) == n_buckets:
            for size, count in layout.sizes.items():
                last_rank, max_ranks[size] = (
                    max_ranks[size],
                    max_ranks[size] - count * layout.repeats,
                )
                slots.append(
                    (size, max_ranks[size] + 1, last_rank, count, token_offset)
                )
            token_offset += layout.repeats * seq_len
    first_ranks = length_counts.cumsum() - length_counts + 1
    last_ranks = np.minimum(length_counts.cumsum(), max_ranks[sizes])
    for length in np.flatnonzero(first_ranks <= last_ranks)[::-1]:
        slots.append(
            (sizes[length], first_ranks[length], last_ranks[length], 0, token_offset)
        )
        token_offset += (last_ranks[length] - first_ranks[length] + 1) * length
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
