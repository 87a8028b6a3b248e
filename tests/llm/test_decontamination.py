"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from scoopflow.llm import decontamination, queries
from scoopflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_leaked_items,
    mask_contaminated,
    winnow_fingerprints,
)
from tests.llm import corpus, plain
from tests.support import assert_same_rows, final_plan, collect_rows

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_contaminated_corpus(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and the variable-length benchmark items they quote.

    The vocabulary is kept small to force hash ties.
    """
    rng = random.Random(seed)
    vocab = ["a", "B", "b", "É", "é", "7", "😀", "x y", "zz"]
    items = [rng.choices(vocab, k=size) for size in [*range(4, 14), *[30] * 12]]
    items += [["a"] * 25, ["alone"], ["just", "two"], items[-1], items[-1][5:]]
    texts = []
    for _ in range(120):
        words = rng.choices(vocab, k=rng.randrange(12))
        for item in rng.sample(items, rng.randrange(3)):
            start = rng.choice([0, rng.randrange(len(item))])
            words += item[start : start + rng.randint(8, 16)] + rng.sample(
                vocab, start % 2
            )
        texts.append(
            "".join(word + rng.choice([" ", ",\n", "_", "\x00"]) for word in words)
        )
    return list(enumerate(texts)), list(enumerate(map(" ".join, items)))


def test_report_matches_brute_force_and_sql(spark, tmp_path, run_statement):
    docs, items = make_contaminated_corpus(0)
    docs += corpus.edge_case_documents()
    items += [
        (100, None),
        (101, " .. "),
        (102, corpus.EDGE_CASE_TEXTS[-1][-300:]),
        (103, "again and"),
    ]
    folder = corpus.write_data_folder(tmp_path, documents=docs, benchmark=items)
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            plain.digest(",".join(ids)),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in plain.find_ngram_overlaps(docs, items)
    ]
    assert 30 < sum(row[-1] for row in expected) < 100
    assert_same_rows(report := queries.benchmark_overlaps(spark, folder), expected)
    columns, sql_rows = run_statement(queries.BENCHMARK_OVERLAPS_SQL, folder)
    assert report.columns == columns
    assert_same_rows(report, sql_rows)


def test_shared_instruction_does_not_cause_row_explosion(spark, monkeypatch):
    original_per_row = decontamination._per_row
    occurrence_counts = []

    def per_row_spy(occurrences):
        occurrence_counts.append(occurrences.count())
        return original_per_row(occurrences)

    monkeypatch.setattr(decontamination, "_per_row", per_row_spy)
    instruction = corpus.prose(0, 30)
    items = [(n, instruction + corpus.prose(n, 12)) for n in range(1, 201)]
    docs = [(n, f"{instruction} own {n} " * 10) for n in range(5)] + [
        (5, items[7][1][60:])
    ]
    docs_df = corpus.table(spark, docs)
    benchmark_df = corpus.table(spark, items, "benchmark")
    expected = [
        (n, n_words, len(positions), ids)
        for n, n_words, positions, ids in plain.find_ngram_overlaps(docs, items)
    ]
    assert_same_rows(find_contamination(docs_df, benchmark_df).drop("spans"), expected)
    assert len(expected[0][-1]) == len(items)
    assert occurrence_counts[0] < 6 * sum(n_words for _, n_words, *_ in expected)


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    docs, items = make_contaminated_corpus(1)
    docs, items = [*docs, *docs[:20], (None, None)], items[10:20]
    docs_df = corpus.table(spark, docs)
    clean_df = drop_contaminated(docs_df, corpus.table(spark, items, "benchmark"))
    expected = [
        row
        for row, (*_, ids) in zip(docs, plain.find_ngram_overlaps(docs, items))
        if not ids
    ]
    assert_same_rows(corpus.unchanged(clean_df, docs_df), expected)


def test_masking_replaces_only_contaminated_spans(spark):
    def mask_spans(text: str | None, positions: list[int]) -> str | None:
        words = list(WORD_PATTERN.finditer(plain.ascii_lower(text or "")))
        starts = [words[pos].start() for pos in positions if pos - 1 not in positions]
        stops = [words[pos].end() for pos in positions if pos + 1 not in positions]
        for start, stop in reversed(list(zip(starts, stops))):
            text = f"{text[:start]}<$1's>{text[stop:]}"
        return text

    docs, items = make_contaminated_corpus(2)
    docs += [
        (500 + n, f"« {text}!\n Own 😀 Words, ({text}) more; ALONE")
        for n, text in items[:9]
    ]
    docs += [
        *corpus.edge_case_documents(),
        *docs[:20],
        (None, items[12][1]),
        (None, None),
    ]
    items += [(102, corpus.EDGE_CASE_TEXTS[-1][5000:5300]), (103, "İstanbul\u00a0ΑΣ")]
    docs_df = corpus.table(spark, docs)
    benchmark_df = corpus.table(spark, items, "benchmark")
    overlaps = [
        positions for _, _, positions, _ in plain.find_ngram_overlaps(docs, items)
    ]
    expected = [
        (doc_id, mask_spans(text, positions))
        for (doc_id, text), positions in zip(docs, overlaps)
    ]
    assert sum((text or "").count("<$1's>") > 1 for _, text in expected) > 3
    result = mask_contaminated(docs_df, benchmark_df, mask="<$1's>")
    assert_same_rows(corpus.unchanged(result, docs_df), expected)


def test_counts_leaked_ngrams_and_matching_documents_per_item(spark):
    def tokenize(text: str | None) -> list[str]:
        return WORD_PATTERN.findall(plain.ascii_lower(text or ""))

    docs, items = make_contaminated_corpus(3)
    docs += [*docs[:9], (None, items[12][1]), (None, None)]
    items += [(100, None), (101, "nowhere to be found"), (None, items[13][1]), items[0]]
    texts = [f" {' '.join(tokenize(text))} " for _, text in set(docs)]
    expected = []
    for item_id, text in set(items):
        words, item_key = tokenize(text), "" if item_id is None else str(item_id)
        starts = range(max(len(words) - 9, bool(words)))
        ngrams = {f" {' '.join(words[start : start + 10])} " for start in starts}
        matches = [{ngram for ngram in ngrams if ngram in text} for text in texts]
        expected.append(
            (item_key, len(ngrams), len(set().union(*matches)), sum(map(bool, matches)))
        )
    docs_df = corpus.table(spark, docs)
    benchmark_df = corpus.table(spark, items, "benchmark")
    assert_same_rows(find_leaked_items(docs_df, benchmark_df), expected)


def test_empty_corpus_has_no_leaks(spark):
    empty_df = corpus.table(spark, [])
    benchmark_df = corpus.table(spark, [(1, "a b")], "benchmark")
    assert mask_contaminated(empty_df, benchmark_df).isEmpty()
    assert collect_rows(find_leaked_items(empty_df, benchmark_df)) == [("1", 1, 0, 0)]


def test_empty_benchmark_has_no_matches_and_plans_have_no_python_udfs(
    spark, saved_plans
):
    docs = spark.range(3).selectExpr("id AS doc_id", "repeat('a ', 20) AS text")
    report = find_contamination(docs, corpus.table(spark, [], "benchmark"))
    assert_same_rows(report, [(n, 20, 0, [], []) for n in range(3)])
    assert "Python" not in final_plan(report) + "".join(saved_plans)


def test_fingerprint_density_is_two_sevenths(spark):
    texts = corpus.table(spark, [(1, corpus.prose(1, 7000))]).select("text")
    assert winnow_fingerprints(texts, [10]).count() == pytest.approx(2000, rel=0.05)
