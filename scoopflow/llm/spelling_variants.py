"""Group rare spellings under a more frequent word at edit distance one.

Neighbours are found with a frequency-vector trie (see ``count_trie``), which no task holds in full.
Its leaves are sorted and range-partitioned. Each leaf first queries a small trie of the range
boundaries to find the ranges it can reach, and then queries each of those in the task that holds
it. Heavily queried ranges are replicated, and their queries are hashed across the replicas.

The words of two matching leaves are compared character by character. An oversized leaf (one with
many anagrams) is shuffled without its words, which are verified later by a join on their deletion
variants.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, let, summarize
from scoopflow.llm.batches import group_into_lists, map_batches
from scoopflow.llm.count_trie import CountTrie, EncodedWords, count_vectors, leaf_names
from scoopflow.llm.joins import ROW_KEY, sparse_left_join
from scoopflow.llm.words import listed, extract_lowercase_words, rewrite_words
from scoopflow.operators.balance import (
    repartition_across_cores,
    prepare_lookup,
    split_large_groups,
)
from scoopflow.operators.graph import resolve_chains
from scoopflow.operators.key_sets import KeySet
from scoopflow.operators.ordered import number_rows
from scoopflow.operators.spelling import deletion_hashes
from scoopflow.workspace import save_iteration, save_table

# Leaves per range and approximate queries per task. Neither affects the result.
RANGE_LEAVES = 10_000
TASK_SEARCHES = 30_000

# Ranges grow in size rather than exceed this count, so their boundaries take at most 32 MB.
MAX_RANGES = 2**20

# A leaf with more words than this is treated as oversized.
LEAF_WORDS = 128
PAIRS_PER_BATCH = 2**18

_LETTER_RUN = f"[{listed([*ascii_letters, *map(chr, range(0xC0, 0x100))])}]+"
_MATCH_SCHEMA = pa.schema(
    {"a": pa.string(), "b": pa.string(), "unverified": pa.binary()}
)


def extract_word_occurrences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of Latin-1 letters, with A to Z lower-cased.

    Null and empty texts yield no rows. Duplicate rows are retained, and other columns are ignored.
    """
    occurrences = docs.selectExpr(
        "doc_id",
        f"explode_outer({extract_lowercase_words('text', _LETTER_RUN)}) AS word",
    )
    return occurrences.where("word IS NOT NULL")


def group_spelling_variants(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each eligible word.

    ``occurrences`` has one row per occurrence of a ``word``. A word is eligible if it has at least
    ``min_length`` code points and its count ``n`` is at least ``min_count``. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form``
    is its most frequent neighbour (the smallest on ties), provided that neighbour is at least
    ``dominance`` times as frequent. Resolving forms transitively gives the ``root``, which is the
    word itself if it has no form.

    Null words are skipped, and words of any length and script are compared in full. Other columns
    are ignored. Empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1 for forms to end in a root, not {dominance}"
        )
    long_words = occurrences.where(f"length(word) >= {min_length}")
    word_counts = summarize(long_words.groupBy("word"), n="count(*)").where(
        f"n >= {min_count}"
    )
    vocabulary = save_table(word_counts)

    symmetric_pairs_expr = (
        "inline(array(struct(a AS word, b AS near), struct(b AS word, a AS near)))"
    )
    neighbours = find_one_edit_pairs(vocabulary).selectExpr(symmetric_pairs_expr)
    best_neighbours = summarize(
        neighbours.join(vocabulary.toDF("near", "near_n"), "near").groupBy("word"),
        n_near="count(*)",
        best="min(struct(-near_n AS rank, near, near_n))",
    )
    dominant_expr = f"IF(best.near_n >= {dominance} * n, best, NULL)"
    forms = save_table(
        with_sql_columns(
            vocabulary.join(best_neighbours, "word", "left"), best=dominant_expr
        ).selectExpr(
            "word",
            "best.near AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "best.near_n",
        )
    )
    roots = resolve_chains(
        forms.selectExpr("word AS source", "form AS target").dropna()
    )
    return forms.join(roots, F.expr("word = source"), "left").selectExpr(
        "word",
        "form",
        "coalesce(target, word) AS root",
        "n",
        "n_near",
        "near_n AS form_n",
    )


def normalize_spellings(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each word of ``text`` with its ``root`` in ``groups``, if any, keeping all rows.

    ``groups`` is the output of ``group_spelling_variants``, or an approved subset of it. Texts are
    tokenised as in ``extract_word_occurrences``. Considering only A to Z, the root is upper-cased
    if the word is all upper case, and otherwise capitalised if the word is. If a word has several
    roots, the smallest is used. Null words and roots are skipped.

    Everything else is preserved: the rest of the text, other columns, duplicate rows, and null or
    empty texts. Texts of any length are rewritten in one pass, and unchanged ones rarely shuffled.
    """
    variants = groups.where("word <> root").groupBy("word")
    variants = prepare_lookup(summarize(variants, root="min(root)"))
    words_expr = f"posexplode_outer({extract_lowercase_words('text', _LETTER_RUN)}) AS (place, word)"
    matched_words = KeySet(variants.select("word")).matching(
        docs.selectExpr(ROW_KEY, words_expr)
    )
    edits = summarize(
        matched_words.join(variants, "word").groupBy("row_key"),
        edits="sort_array(collect_set(struct(place, root)))",
    )
    docs_with_edits = sparse_left_join(
        docs.selectExpr(ROW_KEY, "struct(*) AS document"), edits, "row_key"
    )
    text_col = F.expr(
        f"IF(edits IS NULL, document.text, {_apply_replacements('document.text', 'edits')})"
    )
    return docs_with_edits.select(
        F.col("document").withField("text", text_col).alias("new")
    ).select("new.*")


def find_one_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each pair ``a``, ``b`` of the distinct ``word`` values at edit distance one, once."""
    leaf_col = map_batches(leaf_names, "word", "BINARY").alias("leaf")
    words = save_table(vocabulary.select("word", leaf_col))
    regular, oversized = split_large_groups(words, ["leaf"], LEAF_WORDS)
    leaves = summarize(regular.groupBy("leaf"), words="collect_list(word)")
    if oversized is None:
        return _search_leaves(leaves).select("a", "b")

    leaves = leaves.unionByName(
        oversized.select("leaf").distinct(), allowMissingColumns=True
    )
    matches = save_table(_search_leaves(leaves))
    unverified = prepare_lookup(matches.selectExpr("unverified AS leaf").distinct())
    candidates = with_sql_columns(
        regular.join(unverified, "leaf", "left_semi"), in_crowd="false"
    )
    oversized_pairs = _verify_by_deletions(
        candidates.unionByName(with_sql_columns(oversized, in_crowd="true"))
    )
    return matches.select("a", "b").dropna().union(oversized_pairs)


def _apply_replacements(text: str, edits: str) -> str:
    """Build SQL that replaces the word at each sorted edit's ``place`` with its ``root``."""

    def ascii_upper(expr: str) -> str:
        return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"

    n_skipped_expr = f"edit.place - coalesce(get({edits}, n - 1).place + 1, 0)"
    padded_root_expr = (
        f"array_append(array_repeat(STRING(NULL), {n_skipped_expr}), edit.root)"
    )
    replacement_expr = f"""gap || CASE
        WHEN get(roots, i) IS NULL THEN coalesce(get(written, i), '')
        WHEN written[i] RLIKE '[A-Z]' AND written[i] NOT RLIKE '[a-z]' THEN {ascii_upper("roots[i]")}
        WHEN written[i] RLIKE '^[A-Z]' THEN {ascii_upper("left(roots[i], 1)")} || substring(roots[i], 2)
        ELSE roots[i]
    END"""
    roots_expr = f"flatten(transform({edits}, (edit, n) -> {padded_root_expr}))"
    return let("roots", roots_expr, rewrite_words(text, _LETTER_RUN, replacement_expr))


def _search_leaves(leaves: DataFrame) -> DataFrame:
    """Return verified pairs ``a``, ``b``, and leaves matching an oversized one as ``unverified``."""
    sc = leaves.sparkSession.sparkContext
    leaves, n_leaves = save_iteration(leaves)
    range_size = max(RANGE_LEAVES, n_leaves // MAX_RANGES + 1)
    ranked = number_rows(leaves, ["leaf"], "rank", after=-1)
    boundaries = (
        ranked.where(f"rank > 0 AND rank % {range_size} = 0")
        .select("leaf")
        .toArrow()
        .sort_by("leaf")
    )
    boundaries_bc = sc.broadcast(count_vectors(boundaries["leaf"]))

    ranges_col = map_batches(
        lambda names: _find_reachable_ranges(boundaries_bc.value, names),
        "leaf",
        "ARRAY<INT>",
    )
    routed = ranked.withColumn("reached", ranges_col).withColumn(
        "range", F.explode("reached")
    )
    queries, n_queries = save_iteration(
        routed.selectExpr(
            "range", "leaf", "words", f"rank DIV {range_size} = range AS resides"
        )
    )
    replica_counts = summarize(
        queries.groupBy("range"), n_copies=f"INT(ceil(count(*) / {TASK_SEARCHES}))"
    )
    salted = with_sql_columns(
        queries.join(F.broadcast(replica_counts), "range"),
        own="pmod(hash(leaf), n_copies)",
    )
    salted = with_sql_columns(
        salted, copy="explode(IF(resides, sequence(0, n_copies - 1), array(own)))"
    )
    task_inputs = salted.selectExpr(
        "range", "copy", "leaf", "words", "resides", "copy = own AS searches"
    )
    return (
        repartition_across_cores(task_inputs, "range", "copy", n_rows=n_queries)
        .groupBy("range", "copy")
        .applyInArrow(_search_range, "a STRING, b STRING, unverified BINARY")
    )


def _find_reachable_ranges(boundaries: np.ndarray, names: pa.Array) -> pa.ListArray:
    """Return the ranges that each leaf can reach.

    A search that exits the boundary trie stays between two adjacent boundaries, so in one range.
    """
    n_ranges = len(boundaries) + 1
    results = CountTrie(boundaries).search(count_vectors(names))
    packed_pairs = [
        result.searches * n_ranges + result.places + result.at_leaves
        for result in results
    ]
    query_indices, ranges = np.divmod(np.unique(np.concatenate(packed_pairs)), n_ranges)
    return group_into_lists(query_indices, ranges.astype(np.int32), len(names))


def _search_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    leaves = pa.concat_batches(list(batches)).sort_by("leaf")
    build_rows, probe_rows = (
        np.flatnonzero(leaves[flag]) for flag in ("resides", "searches")
    )
    vectors = count_vectors(leaves["leaf"])
    words = leaves["words"].flatten()
    leaf_sizes = (
        pc.list_value_length(leaves["words"]).fill_null(0).to_numpy().astype(np.int64)
    )

    leaf_pairs = [np.zeros((2, 0), np.int64)]
    for result in CountTrie(vectors[build_rows]).search(vectors[probe_rows]):
        if result.at_leaves:
            leaf_pairs.append(
                np.stack([probe_rows[result.searches], build_rows[result.places]])
            )
    leaf_pairs = np.concatenate(leaf_pairs, axis=1)

    encoded_words = EncodedWords(words)
    make_batch = partial(pa.record_batch, schema=_MATCH_SCHEMA)
    for a, b in _expand_word_pairs(*leaf_pairs, leaf_sizes):
        is_match = encoded_words.one_edit_apart(a, b)
        yield make_batch(
            [words.take(a[is_match]), words.take(b[is_match]), pa.nulls(is_match.sum())]
        )
    unverified = leaves["leaf"].take(
        np.unique(leaf_pairs[:, (leaf_sizes[leaf_pairs] == 0).any(axis=0)])
    )
    yield make_batch([pa.nulls(len(unverified)), pa.nulls(len(unverified)), unverified])


def _expand_word_pairs(
    left_leaves: np.ndarray, right_leaves: np.ndarray, leaf_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand leaf pairs into word index pairs, in batches of about ``PAIRS_PER_BATCH``."""
    offsets = np.cumsum(leaf_sizes) - leaf_sizes
    n_pairs = leaf_sizes[left_leaves] * leaf_sizes[right_leaves]
    split_points = np.flatnonzero(np.diff(np.cumsum(n_pairs) // PAIRS_PER_BATCH)) + 1
    for batch in np.split(np.arange(len(n_pairs)), split_points):
        pair_indices = np.repeat(batch, n_pairs[batch])
        positions = np.arange(len(pair_indices)) - np.searchsorted(
            pair_indices, batch
        ).repeat(n_pairs[batch])
        left, right = np.divmod(positions, leaf_sizes[right_leaves[pair_indices]])
        a = offsets[left_leaves[pair_indices]] + left
        b = offsets[right_leaves[pair_indices]] + right
        yield a[a < b], b[a < b]


def _verify_by_deletions(words: DataFrame) -> DataFrame:
    """Return the pairs of ``words`` at edit distance one where at least one has ``in_crowd`` set.

    Two words differ by a substitution if deleting the same position makes them equal, and by an
    insertion if a deletion from one gives the other. The join therefore matches only neighbours,
    however many words share a leaf.
    """
    hashed = save_table(
        words.select("word", "in_crowd", deletion_hashes("word").alias("hashes"))
    )
    with_ids = with_sql_columns(hashed, id="unhex(sha2(word, 256))")
    variants = with_ids.selectExpr(
        "id", "in_crowd", "posexplode(hashes) AS (gap, hash)"
    )
    deletions = with_sql_columns(
        variants.where("gap > 0"), gap="explode(array(gap, 0))"
    )
    pairs = (
        deletions.toDF("other", "other_in_crowd", "gap", "hash")
        .join(variants, ["gap", "hash"])
        .where("(gap = 0 OR id < other) AND (in_crowd OR other_in_crowd)")
        .select("id", "other")
        .distinct()
    )
    with_left_word = pairs.join(with_ids.selectExpr("id", "word AS a"), "id")
    return with_left_word.join(
        with_ids.selectExpr("id AS other", "word AS b"), "other"
    ).select("a", "b")
