"""Detection of candidate duplicate digests using a pair of Bloom filters.

Each digest sets its bits in the seen-once filter, and bits that were already set are recorded in
the seen-twice filter. Two such pairs merge losslessly: a bit is seen twice if it is seen twice in
either pair or seen once in both. Each task can therefore build its own pair with no false
negatives.

The filters are partitioned into segments, whose count scales with the data, and each segment is
merged by its own task. The seen-once filter is never collected to the driver. The seen-twice filter
is sparse and is OR-folded to a bounded size before it is broadcast.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoopflow.llm.batches import group_into_lists, map_batches

NUM_HASHES = 3
DIGESTS_PER_SEGMENT = 2**18
BITS_PER_SEGMENT = 2**23
FOLDED_BITS = 2**20
MIN_SEGMENTS = 8

# Enough for about 100 million duplicated digests. Beyond that, the false positive rate rises.
MAX_FILTER_BYTES = 64 * 2**20

# Number of Arrow batches that a task adds to each filter pair.
BATCHES_PER_PAIR = 64

_FILTER_PAIR_SCHEMA = "segment INT, once ARRAY<INT>, twice ARRAY<INT>"


def find_duplicate_candidates(
    rows: DataFrame, n_rows: int, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return all rows whose 32-byte ``digest`` is duplicated, plus a few false positives.

    ``rows`` is scanned twice, and ``n_rows`` is used to size the filters.
    """
    n_segments = min(max(MIN_SEGMENTS, n_rows // DIGESTS_PER_SEGMENT), max_filter_bytes)
    folded_width = min(FOLDED_BITS, 4 << (max_filter_bytes // n_segments).bit_length())
    filter_pairs = rows.select("digest").mapInArrow(
        partial(_build_filter_pairs, n_segments), _FILTER_PAIR_SCHEMA
    )

    def merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, BITS_PER_SEGMENT), bool)
        for batch in batches:
            bits, n_pairs = np.unique(batch["once"].flatten(), return_counts=True)
            seen_twice[bits[seen_once[bits] | (n_pairs > 1)]] = True
            seen_twice[batch["twice"].flatten().to_numpy()] = True
            seen_once[bits] = True
        folded = np.packbits(
            seen_twice.reshape(-1, folded_width).any(axis=0), bitorder="little"
        )
        yield pa.record_batch(
            {"segment": batch["segment"][:1], "twice": [folded.tobytes()]}
        )

    duplicate_filter = np.zeros((n_segments, folded_width // 8), np.uint8)
    merged = (
        filter_pairs.groupBy("segment")
        .applyInArrow(merge_segment, "segment INT, twice BINARY")
        .toArrow()
    )
    for segment, folded in zip(*merged.to_pydict().values()):
        duplicate_filter[segment] = np.frombuffer(folded, np.uint8)
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(duplicate_filter)

    def might_contain(digests: pa.Array) -> pa.Array:
        segments, bits = _locate(digests, n_segments)
        is_set = (
            broadcast_filter.value[segments, bits % folded_width // 8] >> (bits % 8) & 1
        )
        return pa.array(is_set.all(axis=1))

    return rows.where(map_batches(might_contain, "digest", "BOOLEAN"))


def _build_filter_pairs(
    n_segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the set bit indices of each non-empty segment, since per-task filters are sparse."""
    for chunk in batched(batches, BATCHES_PER_PAIR):
        segments, bits = _locate(
            pa.concat_arrays([batch["digest"] for batch in chunk]), n_segments
        )
        positions, counts = np.unique(
            segments * BITS_PER_SEGMENT + bits, return_counts=True
        )
        segment_ids, group_indices = np.unique(
            positions // BITS_PER_SEGMENT, return_inverse=True
        )
        bits = (positions % BITS_PER_SEGMENT).astype(np.int32)
        yield pa.record_batch(
            {
                "segment": segment_ids.astype(np.int32),
                "once": group_into_lists(group_indices, bits, len(segment_ids)),
                "twice": group_into_lists(
                    group_indices[counts > 1], bits[counts > 1], len(segment_ids)
                ),
            }
        )


def _locate(digests: pa.Array, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's segment, as a column vector, and its ``NUM_HASHES`` bit indices."""
    words = (
        np.frombuffer(b"".join(digests.to_pylist()), "<u4")
        .reshape(-1, 8)
        .astype(np.int64)
    )
    return words[:, :1] % n_segments, words[:, 1 : 1 + NUM_HASHES] % BITS_PER_SEGMENT
