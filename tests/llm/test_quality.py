"""Tests for quality metrics against a brute-force reference, and for per-source thresholds."""

import random

import numpy as np
import pytest

from scoopflow.llm import quality, queries
from tests.llm import corpus, plain
from tests.support import assert_same_rows, collect_rows

RULES = quality.QualityRules()


def marked_up(seed: int) -> str:
    return corpus.prose(seed).replace(" ", "| ", 30 + seed % 20)


def long_winded(seed: int) -> str:
    return corpus.prose(seed, syllables=(4, 7))


def test_counts_and_base_rules(spark, tmp_path):
    rng = random.Random(0)
    alphabet = ["a", "b", "É", "#", " ", " ", "\n", "\t", "\u00a0"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(150)]
    distinct_words = [f"w{n}" for n in range(50)]
    texts += [
        " ".join(distinct_words[1:]),
        *(" ".join(distinct_words + ["x"] * n) for n in (0, 50, 51)),
    ]
    rows = [*enumerate(texts), *corpus.edge_case_documents()]
    result = queries.quality_verdicts(
        spark, corpus.write_data_folder(tmp_path, documents=rows)
    )
    assert result.columns[:8] == [
        "doc_id",
        *quality.COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
    ]

    actual = collect_rows(result)
    counts = [(doc_id, *plain.quality_counts(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in counts]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(row[7] is False for row in actual if row[6])


def test_outlier_thresholds_are_per_source(spark):
    sources = [
        (corpus.prose, "en", "news"),
        (marked_up, "en", "tables"),
        (long_winded, "de", "news"),
        (marked_up, None, None),
    ]
    rows = [
        (0, make_text(seed), *group_key)
        for make_text, *group_key in sources
        for seed in range(40)
    ]
    rows += [
        (1, marked_up(99), "en", "news"),
        (2, long_winded(99), "en", "news"),
        (3, corpus.prose(99), "de", "news"),
        (4, corpus.prose(99).upper(), "en", "news"),
        *[(None, marked_up(99).upper(), "de", "two of a kind")] * 2,
        (5, None, "en", "news"),
    ]
    docs = corpus.table(spark, rows)
    rejected_df = (
        quality.evaluate_quality(docs, RULES)
        .where("NOT kept")
        .select("doc_id", "outliers")
    )
    assert_same_rows(
        rejected_df,
        [
            (1, ["symbols"]),
            (2, ["word_length"]),
            (3, ["word_length"]),
            (4, ["capitals"]),
            (5, []),
        ],
    )
    accepted_rows = corpus.unchanged(quality.drop_low_quality(docs, RULES), docs)
    assert_same_rows(accepted_rows, [row[:2] for row in rows if not row[0]])


def test_merged_sketches_match_full_dataset_quartiles(spark):
    signal = quality.QualitySignal("size", "n_words", low_is_bad=True)
    rules = quality.QualityRules(reach=0, signals=(signal,))
    sizes = [50 + n * n // 40 for n in range(200)]
    rows = [(n, corpus.prose(n, size), "en", "news") for n, size in enumerate(sizes)]
    first_sketch, second_sketch = (
        quality.sketch_signals(
            quality.compute_text_metrics(corpus.table(spark, batch), rules), rules
        )
        for batch in (rows[:70], rows[70:])
    )
    thresholds = quality.learn_thresholds(
        first_sketch.union(second_sketch), rules
    ).select("limits.size.*")
    expected = np.percentile(sizes, [25, 75]) / (
        1 + np.array([1, -1]) * quality.SKETCH_RELATIVE_ERROR
    )
    assert collect_rows(thresholds)[0] == pytest.approx(
        expected, quality.SKETCH_RELATIVE_ERROR
    )


def test_source_of_any_size_uses_its_own_thresholds(spark):
    rows = [(0, corpus.prose(seed), "en", "news") for seed in range(1000)]
    rows += [
        (n, marked_up(seed), "en", str(n))
        for n in (1, 2, 7, 99, 100)
        for seed in range(n)
    ]
    assert (
        quality.evaluate_quality(corpus.table(spark, rows)).where("NOT kept").isEmpty()
    )
    assert quality.drop_low_quality(corpus.table(spark, [])).isEmpty()


def test_quality_flags_match_reference_iqr_fences(spark):
    rng, rel_error, rows, expected = (
        random.Random(1),
        quality.SKETCH_RELATIVE_ERROR,
        [],
        [],
    )

    def make_noisy_text(seed: int) -> str:
        text = corpus.prose(
            seed, rng.randint(60, 300), (1, 3 + int(rng.paretovariate(3)))
        )
        n_uppercase = int(4 * rng.paretovariate(0.7))
        suffix = text[n_uppercase:].replace(" ", "# ", int(rng.paretovariate(0.7)) - 1)
        return text[:n_uppercase].upper() + suffix

    def compute_signal_counts(text: str) -> list[tuple[int, int, int]]:
        """Return (count, increment per additional occurrence, denominator) for each signal."""
        n_words, chars, symbols, repeated_lines, repeated_words = plain.quality_counts(
            text
        )
        n_lines = sum(bool(plain.words(line)) for line in text.split("\n"))
        counts = (chars, 0), (symbols, 1), (sum(map(str.isupper, text.split())), 1)
        word_signals = [(*count, n_words) for count in (*counts, (repeated_words, 6))]
        return [*word_signals, (repeated_lines, 1, n_lines)]

    for size in (3, 12, 150):
        texts = [make_noisy_text(seed) for seed in range(size)]
        counts, increments, totals = np.transpose(
            list(map(compute_signal_counts, texts)), (2, 0, 1)
        )
        gamma = (1 + rel_error) / (1 - rel_error)
        values = counts / totals
        bucketed = gamma ** np.ceil(
            np.log((counts + increments) / totals) / np.log(gamma)
        ) * (1 - rel_error)
        q1, q3 = np.percentile(bucketed, [25, 75], axis=0) / [
            [1 + rel_error],
            [1 - rel_error],
        ]
        margin = RULES.reach * (q3 - q1)
        is_inlier = (values <= q3 + margin).all(axis=1) & (values >= q1 - margin)[:, 0]
        expected += enumerate(is_inlier.tolist(), len(rows))
        rows += [(n, text, "en", str(size)) for n, text in enumerate(texts, len(rows))]
    assert 3 < sum(not is_inlier for _, is_inlier in expected) < 40
    result = quality.evaluate_quality(corpus.table(spark, rows))
    assert_same_rows(result.select("doc_id", "kept"), expected)
