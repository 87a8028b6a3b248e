"""Fuzzy string joins. The candidate filters produce no false negatives."""

from collections import Counter
from collections.abc import Sequence
from itertools import batched, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, with_sql_columns_once, summarize
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.gram_index import FLOAT_TOLERANCE, NGramIndex

# Salt factor. There are only a few dozen length bands, so each is replicated and its input strings
# are distributed across the replicas.
BAND_COPIES = 16

# Up to this many keys, comparing against every key in a band is cheaper than n-gram index joins.
MAX_BANDED_KEYS = 2_000

# Above this combined length the bitmasks saturate, so character counts are compared before scoring.
_LONG_PAIR_THRESHOLD = 100


def build_fuzzy_index(
    keys: DataFrame, key: str, cutoff: float, n_keys: int
) -> DataFrame | NGramIndex:
    """Build an index for ``find_closest_key``, chosen by key count. Both types give the same matches."""
    if not 0 < cutoff <= 1:
        raise ValueError(
            f"the similarity cutoff must be above 0 and at most 1, not {cutoff}"
        )
    if n_keys > MAX_BANDED_KEYS:
        return NGramIndex(keys, key, cutoff)
    return prepare_lookup(file_by_length(keys, key, cutoff))


def file_by_length(keys: DataFrame, key: str, cutoff: float) -> DataFrame:
    """Index keys for ``find_closest_key``, with one row per salted length band a key may match."""
    min_length_ratio = cutoff / (2 - cutoff) - FLOAT_TOLERANCE
    min_band, max_band = (
        _length_band(f"_key_length {op} {min_length_ratio}D") for op in "*/"
    )
    entries_df = keys.selectExpr(
        f"{key} AS _key",
        f"length({key}) AS _key_length",
        f"{_letter_bitmask(key)} AS _key_mask",
    )
    buckets_expr = (
        f"sequence({min_band} * {BAND_COPIES}, ({max_band} + 1) * {BAND_COPIES} - 1)"
    )
    return with_sql_columns(entries_df, _key_shelf=f"explode({buckets_expr})")


def find_closest_key(
    df: DataFrame, text: str, index: DataFrame | NGramIndex, cutoff: float
) -> DataFrame:
    """Add a ``closest`` struct with the ``key`` most similar to ``text`` and its ``score``.

    Input rows must be distinct. The struct is null if ``text`` is null or no key reaches
    ``cutoff``; ties resolve to the greatest key. Candidates are retrieved from ``index`` by rarest
    n-grams, or by length band and character bitmask. A bounded Levenshtein distance prunes nearly
    all of them before scoring.
    """
    total_length = f"(length({text}) + length(_key))"
    min_score = f"{cutoff - FLOAT_TOLERANCE}D"
    distance_filter = (
        f"levenshtein(_key, {text}, INT((1 - {min_score}) * {total_length})) >= 0"
    )
    if isinstance(index, NGramIndex):
        candidates_df = df.join(
            index.candidates(df, text).where(distance_filter), text, "left"
        )
    else:
        length_expr = f"length({text})"
        bucket_expr = f"{_length_band(length_expr)} * {BAND_COPIES} + pmod(hash({text}), {BAND_COPIES})"
        probe_df = with_sql_columns_once(
            df, _length=length_expr, _shelf=bucket_expr, _mask=_letter_bitmask(text)
        )
        max_overlap = """least(
            _length - bit_count(_mask & ~_key_mask), _key_length - bit_count(_key_mask & ~_mask))"""
        bitmask_filter = f"2 * {max_overlap} >= {min_score} * (_length + _key_length)"
        join_condition = F.expr(
            f"_shelf = _key_shelf AND IF({bitmask_filter}, {distance_filter}, false)"
        )
        candidates_df = probe_df.join(index, join_condition, "left")

    def score_pairs(keys: pa.Array, texts: pa.Array) -> pa.Array:
        has_candidate = keys.is_valid()
        pair_columns = (
            column.filter(has_candidate).to_pylist() for column in (keys, texts)
        )
        scores = pa.array(map(similarity, *pair_columns, repeat(cutoff)), pa.float64())
        return pc.replace_with_mask(
            pa.nulls(len(keys), pa.float64()), has_candidate, scores
        )

    text_to_score = F.expr(f"IF(_key IS NULL, NULL, {text})")
    scored_df = candidates_df.withColumn(
        "_score", F.arrow_udf(score_pairs, "DOUBLE")("_key", text_to_score)
    )
    best_match_expr = (
        "max(IF(_score IS NULL, NULL, struct(_score AS score, _key AS key)))"
    )
    return summarize(scored_df.groupBy(df.columns), closest=best_match_expr)


def similarity(key: str, text: str, at_least: float = 0.0) -> float | None:
    """Return the Ratcliff-Obershelp similarity: twice the matched characters over the total length.

    Matches the longest common substring, preferring the earliest in ``key`` and then in ``text``,
    and repeats on either side of it. Returns None as soon as the score cannot reach ``at_least``.

    Common substrings left of a match are shorter than it, and those to its right are no longer, so
    each search stops at that bound. Otherwise, evenly spaced edits would each cost a full scan.
    """
    if key == text:
        return 1.0
    total_length = len(key) + len(text)
    if (
        total_length > _LONG_PAIR_THRESHOLD
        and 2 * (Counter(key) & Counter(text)).total() / total_length < at_least
    ):
        return None
    max_matches = min(len(key), len(text))
    stack = [(key, text, len(text))]
    while stack and 2 * max_matches / total_length >= at_least:
        key_part, text_part, max_size = stack.pop()
        key_start = size = 0
        for end in range(1, len(key_part) + 1):
            if key_part[end - size - 1 : end] in text_part:
                size += 1
                key_start = end - size
                if size == max_size:
                    break
        max_matches += size - min(len(key_part), len(text_part))
        if size:
            text_start = text_part.find(key_part[key_start : key_start + size])
            before = key_part[:key_start], text_part[:text_start], size - 1
            after = key_part[key_start + size :], text_part[text_start + size :], size
            for a, b, max_size in before, after:
                if a and b and max_size:
                    stack.append((a, b, max_size))
                    max_matches += min(len(a), len(b))
    return (
        2 * max_matches / total_length
        if 2 * max_matches / total_length >= at_least
        else None
    )


def single_edit_edges(words_df: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the ``node`` ids of distinct words at edit distance 1.

    Two words differ by a substitution if deleting the same position makes them equal, and by an
    insertion if deleting a character from one yields the other. Words sharing a deletion variant
    are each linked to one such word rather than pairwise. The alphabet size bounds how many words
    can share a variant at a given position.
    """
    variants_df = words_df.select("node", deletion_hashes("word").alias("hashes"))
    variants_df = variants_df.selectExpr(
        "node", "posexplode_outer(hashes) AS (gap, hash)"
    )
    variants_df = variants_df.selectExpr("node", "gap", "hash.*")
    matches_df = with_sql_columns(
        variants_df,
        whole="min(IF(gap = 0, node, NULL)) OVER (PARTITION BY high, low ORDER BY gap, node)",
        neighbour="lag(struct(gap, node)) OVER (PARTITION BY high, low ORDER BY gap, node)",
    )
    target_node_expr = "coalesce(whole, IF(neighbour.gap = gap, neighbour.node, NULL))"
    return matches_df.selectExpr("node AS a", f"{target_node_expr} AS b").where(
        "a <> b"
    )


def deletion_hashes(word: Column | str) -> Column:
    """Return the 128-bit hash of a word, followed by the hash of each single-character deletion.

    Each hash is a sum of hashed (position, character) terms, so prefix sums yield all deletions in
    time linear in the word length. Building the variant strings would take quadratic time.
    """

    def hash_batch(words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_hash_words(chunk) for chunk in batched(words.to_pylist(), 500)]
        )

    return F.arrow_udf(hash_batch, "ARRAY<STRUCT<high: BIGINT, low: BIGINT>>")(word)


def _hash_words(words: Sequence[str]) -> pa.Array:
    # Prefix each word with a padding character, whose position represents the unmodified word.
    padded_lengths = np.array([len(word) + 1 for word in words])
    code_points = np.frombuffer(
        "".join(f"\0{word}" for word in words).encode("utf-32-le"), np.uint32
    )
    offsets = np.append(0, np.cumsum(padded_lengths))
    starts = np.repeat(offsets[:-1], padded_lengths)
    ends = np.repeat(offsets[1:], padded_lengths)
    positions = np.arange(len(code_points))

    def compute_prefix_sums(shift: int, seed: int) -> np.ndarray:
        terms = pd.util.hash_array(
            ((positions - starts - shift) << 22 | code_points) << 1 | seed
        )
        return np.append(np.uint64(0), np.cumsum(terms * (positions > starts)))

    def compute_hash64(seed: int) -> np.ndarray:
        unshifted = compute_prefix_sums(0, seed)
        shifted = compute_prefix_sums(1, seed)
        variant_hashes = (
            unshifted[positions]
            - unshifted[starts]
            + shifted[ends]
            - shifted[positions + 1]
        )
        return np.where(
            positions > starts, variant_hashes, unshifted[ends] - unshifted[starts]
        ).view(np.int64)

    hashes = pa.StructArray.from_arrays(
        [compute_hash64(0), compute_hash64(1)], ["high", "low"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)


def _length_band(length_expr: str) -> str:
    """Return SQL for a logarithmic length band, so a key of any length spans only a few bands."""
    return f"INT(10 * log1p({length_expr}))"


def _letter_bitmask(text: str) -> str:
    """Return SQL for a bitmask with one bit per character class present and another if it repeats.

    Each bit set in one string's mask but not in the other's implies an unmatched character.
    """
    bits_expr = (
        f"transform(split({text}, ''), letter -> shiftleft(1L, ascii(letter) % 32))"
    )
    return f"aggregate({bits_expr}, 0L, (mask, bit) -> mask | bit | shiftleft(mask & bit, 32))"
