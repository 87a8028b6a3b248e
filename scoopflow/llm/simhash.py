"""Near-duplicate detection with SimHash, using a meet-in-the-middle search for candidate pairs.

Two fingerprints within Hamming distance ``d`` share a variant within half that distance of each.
Every distinct fingerprint therefore emits the variants in its Hamming ball, and a shuffle on the
variant co-locates all close fingerprints. A bucket holds at most as many fingerprints as the ball
has variants (65 for a distance of two), so there are no hot keys, however duplicated the corpus is.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, summarize
from scoopflow.llm.batches import map_text_batches, to_utf8_bytes
from scoopflow.llm.joins import ROW_KEY, skew_join, filter_kept_documents
from scoopflow.operators.graph import connected_components
from scoopflow.workspace import save_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the bigint ``fingerprint`` and ``component_id`` for every document.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Duplicate rows are
    preserved and other columns are ignored. Empty input gives empty output.
    """
    doc_fingerprints = _save_fingerprints(docs, shingle_words)
    components = save_table(_assign_components(doc_fingerprints, max_distance))
    component_ids = summarize(
        components.groupBy("component"),
        component_id="min(row_key.doc_id)",
        n_members="count(*)",
    )
    component_lookup = skew_join(
        components, save_table(component_ids), "component", "n_members"
    )
    component_lookup = save_table(
        component_lookup.select("fingerprint", "component_id", "n_docs")
    )
    return skew_join(
        doc_fingerprints, component_lookup, "fingerprint", "n_docs"
    ).select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with its columns unchanged.

    Null ids sort last. Ties between rows with the same id are broken by the hash of the text.
    """
    doc_fingerprints = _save_fingerprints(docs, shingle_words)
    components = _assign_components(doc_fingerprints, max_distance).groupBy("component")
    kept_keys = summarize(components, row_key="min(row_key)").select("row_key")
    flags = with_sql_columns(doc_fingerprints.select("row_key"), kept="false").union(
        with_sql_columns(kept_keys, kept="true")
    )
    key_stats = summarize(
        flags.groupBy("row_key"), kept="bool_or(kept)", n_rows="count_if(NOT kept)"
    )
    kept_expr = (
        "explode(IF(kept AND n_rows > 1, array(true, false), array(kept))) AS kept"
    )
    return filter_kept_documents(docs, key_stats.selectExpr("row_key", kept_expr))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        digests = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(digests, "V8").view(np.uint8)).reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority), signed=True)

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, to_utf8_bytes(texts)), pa.int64())

    return map_text_batches(hash_batch, text, "BIGINT")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges ``a``, ``b`` connecting distinct fingerprints within ``max_distance``.

    Fingerprints that share a variant are linked only to the one nearest to that variant. A close
    pair always shares a variant within ``max_distance // 2`` bits of one of the two. The nearest
    fingerprint is no further away, so both are close to it, and the connected components are the
    same as with all pairs.
    """
    masks_sql = ", ".join(
        f"{mask}L" for mask in _hamming_ball_masks((max_distance + 1) // 2)
    )
    with_masks = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS flip"
    )
    variants = with_masks.selectExpr("fingerprint", "fingerprint ^ flip AS variant")
    nearest_expr = """first(fingerprint) OVER (
        PARTITION BY variant ORDER BY bit_count(variant ^ fingerprint), fingerprint
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    return (
        with_sql_columns(variants, nearest=nearest_expr)
        .where("nearest <> fingerprint")
        .selectExpr(
            "least(nearest, fingerprint) AS a", "greatest(nearest, fingerprint) AS b"
        )
        .distinct()
        .where(f"bit_count(a ^ b) <= {max_distance}")
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    return [
        sum(subset)
        for n_bits in range(radius + 1)
        for subset in combinations(bits, n_bits)
    ]


def _save_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return save_table(docs.select(F.expr(ROW_KEY), fingerprint_col))


def _assign_components(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum ``row_key``, ``n_docs`` and ``component`` per distinct ``fingerprint``."""
    distinct_fingerprints = save_table(
        summarize(
            doc_fingerprints.groupBy("fingerprint"),
            row_key="min(row_key)",
            n_docs="count(*)",
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    labelled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return with_sql_columns(labelled, component="coalesce(component, fingerprint)")
