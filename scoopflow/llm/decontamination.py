"""Detect passages that training documents share with a benchmark, using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing" (2003). The minimum k-gram hash in each sliding
window of words is selected as a fingerprint. Equal windows select equal hashes, so every shared
passage at least one window long shares a fingerprint, although only two in seven k-grams are used.

Each fingerprint carries the words covered by the windows that selected it. When a document and a
benchmark item share a fingerprint, both sides expand it into those windows. The windows are matched
exactly with an equi-join, which avoids pairwise comparisons for phrases common to many items, and
overlapping matches are merged into passages. Everything runs as Spark SQL, texts are scanned once,
and only the matches and one small row per document are shuffled.

The index stores each window once, with a 128-bit hash of the set of items that contain it. An
instruction prefix shared by all items therefore costs one row per occurrence, and item ids are
resolved only once per document.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import (
    with_sql_columns,
    with_sql_columns_once,
    let,
    literal,
    summarize,
)
from scoopflow.llm.joins import ROW_KEY, sparse_left_join
from scoopflow.llm.words import listed, extract_lowercase_words, rewrite_words
from scoopflow.operators.balance import prepare_lookup
from scoopflow.operators.key_sets import KeySet
from scoopflow.workspace import materialize_table_with_metrics, save_table

WINDOW_WORDS = 10

# The mask contains a word so that the words on either side of it cannot form a new matching window.
MASK = "[BENCHMARK]"

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = listed(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD = f"[^{_SEPARATORS}]+"
_WORDS = extract_lowercase_words("text", _WORD)
_ITEM_ID = "coalesce(STRING(item_id), '') AS item_id"
_FINGERPRINT = ["width", "fingerprint"]
_ITEM_SET_HASH = "array(bit_xor(xxhash64(0, item_id)), bit_xor(xxhash64(1, item_id)))"


class _BenchmarkIndex(NamedTuple):
    """Windows by fingerprint, the items for each item-set hash (``owners``), and window widths."""

    windows: DataFrame
    items: DataFrame
    widths: list[int]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``spans`` and ``item_ids`` per document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or all words of a shorter item. Every word inside an occurrence of a window is a hit.
    Consecutive hits form a span, whose ``start`` and exclusive ``stop`` are zero-based word
    offsets. The ids of the matched items are sorted as strings.

    Null and empty texts have no words, so they never match. Benchmark rows that share an id are
    one item, and a null id is treated as an empty string. Every row of ``docs`` gets its own
    result, regardless of its id. Other columns are ignored. An empty benchmark matches nothing,
    and empty ``docs`` returns no rows.
    """
    index = _index(benchmark, window_words)
    word_counts, occurrences = _find_window_matches(docs, index)
    matches = save_table(_per_row(occurrences))
    item_matches = with_sql_columns(matches, owners="explode(owners)").join(
        prepare_lookup(index.items), "owners"
    )
    items = summarize(
        item_matches.groupBy("row_key"), item_ids="sort_array(collect_set(item_id))"
    )
    return word_counts.join(
        matches.join(items, "row_key"), "row_key", "left"
    ).selectExpr(
        "row_key.doc_id",
        "n_words",
        "coalesce(array_size(places), 0L) AS n_hit",
        f"coalesce({_consecutive_runs('places')}, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, with all columns unchanged."""
    matches = _search_benchmark(docs, benchmark, window_words)
    keyed = docs.selectExpr(ROW_KEY, "struct(*) AS document")
    joined = sparse_left_join(
        keyed, matches.selectExpr("row_key", "true AS is_hit"), "row_key"
    )
    return joined.where("is_hit IS NULL").select("document.*")


def mask_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    mask: str = MASK,
) -> DataFrame:
    """Return all rows, replacing each ``find_contamination`` span in ``text`` with ``mask``.

    This avoids dropping a long document that quotes one item. A span runs from the start of its
    first word to the end of its last. The rest of the text, all other columns, and rows without a
    span, including null texts, are unchanged. Very few texts without a span are shuffled.
    """
    matches = _search_benchmark(docs, benchmark, window_words)
    keyed = docs.selectExpr(ROW_KEY, "struct(*) AS document")
    joined = sparse_left_join(
        keyed,
        matches.selectExpr("row_key", f"{_consecutive_runs('places')} AS spans"),
        "row_key",
    )
    text = F.expr(
        f"IF(spans IS NULL, document.text, {_mask_spans('document.text', 'spans', mask)})"
    )
    return joined.select(F.col("document").withField("text", text).alias("new")).select(
        "new.*"
    )


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report contamination per benchmark item, to exclude items when the corpus cannot change.

    Returns each ``item_id`` as a string, with its number of distinct windows (``n_windows``), how
    many of those occur in the corpus (``n_leaked``), and how many documents contain one
    (``n_docs``). Duplicate rows in either table count once, and an item without words has all-zero
    counts. Edge cases are handled as in ``find_contamination``.
    """
    index = _index(benchmark, window_words)
    _, occurrences = _find_window_matches(docs, index)
    hits = save_table(occurrences.select("owners", "window", "row_key"))
    metric_inputs = {
        "n_windows": index.windows.select("owners", "window"),
        "n_leaked": hits.select("owners", "window"),
        "n_docs": hits.select("owners", "row_key"),
    }
    report = benchmark.selectExpr(_ITEM_ID).distinct()
    items = prepare_lookup(index.items)
    for metric, rows in metric_inputs.items():
        item_rows = rows.distinct().join(items, "owners").drop("owners").distinct()
        counts = summarize(item_rows.groupBy("item_id"), **{metric: "count(*)"})
        report = report.join(counts, "item_id", "left")
    return report.fillna(0)


def winnow_fingerprints(texts: DataFrame, widths: Iterable[int]) -> DataFrame:
    """Replace ``text`` with ``n_words`` and one row per fingerprint and window ``width``.

    Each ``fingerprint`` has its surrounding words in ``stretch`` and their offset in ``start``. A
    text without fingerprints gets a row of nulls, so exactly one row per text has ``is_first`` set.
    """
    fingerprints_sql = f"concat({', '.join(map(_select_fingerprints, widths))})"
    struct_sql = let(
        "words",
        _WORDS,
        f"struct(BIGINT(size(words)) AS n_words, {fingerprints_sql} AS chosen)",
    )
    winnowed = with_sql_columns_once(texts, both=struct_sql).selectExpr(
        "* EXCEPT (text, both)", "both.*"
    )
    exploded = winnowed.selectExpr(
        "* EXCEPT (chosen)", "posexplode_outer(chosen) AS (turn, entry)"
    )
    return exploded.selectExpr(
        "* EXCEPT (turn, entry)", "coalesce(turn, 0) = 0 AS is_first", "entry.*"
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    _, occurrences = _find_window_matches(docs, _index(benchmark, window_words))
    return _per_row(occurrences)


def _per_row(occurrences: DataFrame) -> DataFrame:
    """Aggregate matches per row into word positions (``places``) and distinct ``owners`` hashes."""
    matches = summarize(
        occurrences.groupBy("row_key"),
        windows="collect_set(struct(start, width))",
        owners="collect_set(owners)",
    )
    positions = (
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.width - 1)))"
    )
    return with_sql_columns(
        matches, places=f"sort_array(array_distinct({positions}))"
    ).drop("windows")


def _find_window_matches(
    docs: DataFrame, index: _BenchmarkIndex
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every row, and every occurrence of a benchmark window."""
    benchmark_keys = KeySet(index.windows.select(_FINGERPRINT))
    marked = benchmark_keys.mark(
        winnow_fingerprints(docs.selectExpr(ROW_KEY, "text"), index.widths), "is_hit"
    )
    saved = save_table(marked.where("is_first OR is_hit"))
    occurrences = _expand_to_windows(saved.where("is_hit")).join(
        index.windows, [*_FINGERPRINT, "window"]
    )
    return saved.where("is_first").select("row_key", "n_words"), occurrences


def _index(benchmark: DataFrame, window_words: int) -> _BenchmarkIndex:
    """Build the index. Hashes are combined map-side, so no task collects all items of a window."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    items = benchmark.selectExpr(
        _ITEM_ID, "text", f"least(size({_WORDS}), {window_words}) AS own_width"
    )
    items, metrics = materialize_table_with_metrics(
        items, widths="collect_set(own_width)"
    )
    widths = sorted(set(metrics["widths"]) - {0}) or [window_words]
    item_windows = _expand_to_windows(
        winnow_fingerprints(items, widths).where("width = own_width")
    )
    item_sets = summarize(
        item_windows.select("window", "item_id").distinct().groupBy("window"),
        owners=_ITEM_SET_HASH,
    )
    item_windows = save_table(
        item_windows.select(*_FINGERPRINT, "window", "item_id").join(
            item_sets, "window"
        )
    )
    windows = prepare_lookup(item_windows.drop("item_id").distinct())
    return _BenchmarkIndex(
        windows, item_windows.select("owners", "item_id").distinct(), widths
    )


def _select_fingerprints(width: int) -> str:
    """Build SQL that emits an entry whenever the sliding window selects a new k-gram."""
    gram_words = (width + 1) // 2
    n_grams = width - gram_words + 1

    def slice_args(array: str, n: int) -> str:
        return ", ".join(f"get({array}, i + {offset})" for offset in range(n))

    def map_windows(n_words: int, expr: str) -> str:
        return f"transform(sequence(0, size(words) - {n_words}), i -> {expr})"

    gram_hashes = map_windows(
        gram_words, f"xxhash64({slice_args('words', gram_words)})"
    )
    min_hashes = map_windows(
        width, f"least({2**63 - 1}L, {slice_args('grams', n_grams)})"
    )
    is_new_fingerprint = (
        "i = 0 OR lowest[i] <> lowest[i - 1] OR lowest[i - 1] = grams[i - 1]"
    )
    starts = f"filter(sequence(0, size(lowest) - 1), i -> {is_new_fingerprint})"
    context = f"concat_ws(' ', {slice_args('words', width + n_grams - 1)})"
    entry = f"struct({width} AS width, lowest[i] AS fingerprint, i AS start, {context} AS stretch)"
    entries = let(
        "grams",
        gram_hashes,
        let("lowest", min_hashes, f"transform({starts}, i -> {entry})"),
    )
    return f"IF(size(words) < {width}, array(), {entries})"


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each ``stretch`` into one row per complete ``window``, with its own ``start``."""
    tokenized = with_sql_columns_once(fingerprints, words="split(stretch, ' ')").drop(
        "stretch"
    )
    shifted = with_sql_columns(
        tokenized, shift="explode(sequence(0, size(words) - width))"
    )
    window = "array_join(slice(words, shift + 1, width), ' ')"
    return with_sql_columns(shifted, start="start + shift", window=window).drop(
        "words", "shift"
    )


def _consecutive_runs(places: str) -> str:
    """Build SQL for ``start`` and ``stop`` of each run of consecutive values in a sorted array."""
    starts = f"filter({places}, (place, i) -> NOT get({places}, i - 1) <=> place - 1)"
    ends = f"filter({places}, (place, i) -> NOT get({places}, i + 1) <=> place + 1)"
    return f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b + 1 AS stop))"


def _mask_spans(text: str, spans: str, mask: str) -> str:
    """Build SQL that replaces every span of words with ``mask`` in a single pass."""
    span_tags = """concat(
        array_repeat('outside', span.start - coalesce(get(found, n - 1).stop, 0)),
        array('first'),
        array_repeat('inside', span.stop - span.start - 1))"""
    word_tags = let(
        "found", spans, f"flatten(transform(found, (span, n) -> {span_tags}))"
    )
    replacement = f"""CASE get(roles, i)
        WHEN 'first' THEN gap || {literal(mask)}
        WHEN 'inside' THEN ''
        ELSE gap || coalesce(get(written, i), '')
    END"""
    return let("roles", word_tags, rewrite_words(text, _WORD, replacement))
