"""Tests for the toxicity classifier on held-out documents. The abusive texts are synthetic."""

import math
import re
import zlib

import numpy as np
import pytest

from scoopflow.llm import batches, queries, toxicity
from scoopflow.llm.fitting import minimize
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, collect_rows

LABELS = [(n, int(n % 6 == 0)) for n in range(500)]
DOCUMENTS = [
    (n, (corpus.abusive if toxic else corpus.prose)(n, 30 + n)) for n, toxic in LABELS
]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def train(spark, documents, labels, **options) -> toxicity.ToxicityModel:
    labels = make_df(spark, labels, corpus.SCHEMAS["labels"])
    return toxicity.train_toxicity(corpus.table(spark, documents), labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    documents = [*DOCUMENTS, *DOCUMENTS[:9], (None, "x"), (700, None), (701, "unsure")]
    labels = [*LABELS, (0, 0), (None, 1), (700, 0), (701, None), (999, 1)]
    return train(spark, documents, labels, max_examples=120)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    flipped_labels = [(n, 1 - toxic if held_out(n) else toxic) for n, toxic in LABELS]
    documents = DOCUMENTS + corpus.edge_case_documents()
    results = []
    for labels in (LABELS, flipped_labels):
        folder = corpus.write_data_folder(tmp_path, documents=documents, labels=labels)
        results.append(
            queries.toxicity_scores(spark, folder).toArrow().sort_by("doc_id")
        )
    assert results[0] == results[1]
    assert results[0].column_names == ["doc_id", "held_out", "score", "predicted"]
    rows = collect_rows(results[0])
    assert [row[:2] for row in rows] == [
        (doc_id, held_out(doc_id)) for doc_id, _ in documents
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    correct = [row[3] == toxic for row, (_, toxic) in zip(rows, LABELS) if row[1]]
    assert np.mean(correct) >= 0.98 and not any(row[3] for row in rows[len(LABELS) :])


def test_drops_insult_variants_and_preserves_other_rows(spark, model):
    clean_rows = [*[(1, corpus.prose(900))] * 2, (None, "kalo"), (2, None), (3, "")]
    toxic_rows = [
        (4, "You NINCOMPOOPS!!"),
        (None, f"{corpus.prose(900)} (dunderheaded-blockheads)"),
    ]
    docs = corpus.table(spark, clean_rows + toxic_rows)
    assert_same_rows(
        corpus.unchanged(toxicity.drop_toxic(docs, model), docs), clean_rows
    )


def test_scores_are_independent_of_slice_size(spark, model, monkeypatch):
    docs = corpus.table(spark, DOCUMENTS[:60])
    batched_scores = sorted(collect_rows(toxicity.score_toxicity(docs, model)))
    monkeypatch.setattr(batches, "SLICE_SIZE", 1)
    assert sorted(collect_rows(toxicity.score_toxicity(docs, model))) == batched_scores


def test_scores_match_naive_ngram_implementation(spark, model):
    weights = dict(zip(model.buckets.tolist(), model.ratios * model.weights))

    def hash_ngram(ngram: str) -> int:
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
        return hash_value >> 64 - toxicity.BUCKET_BITS

    def score_text(text: str) -> float:
        words = re.findall(r"[^\W_]+", text.lower())
        sizes = range(3, toxicity.MAX_NGRAM_LENGTH + 1)
        ngrams = (
            f" {w} "[i : i + n]
            for w in words
            for n in sizes
            for i in range(len(w) + 3 - n)
        )
        weight_sum = sum(weights.get(hash_ngram(ngram), 0) for ngram in ngrams)
        return 1 / (
            1 + math.exp(-weight_sum * math.sqrt(2000 / (len(text) + 300)) - model.bias)
        )

    texts = [text for _, text in DOCUMENTS[:40]] + ["", "NINNY!!ninny_x  Ñ-1"]
    scores = dict(
        collect_rows(
            toxicity.score_toxicity(corpus.table(spark, enumerate(texts)), model)
        )
    )
    assert scores == pytest.approx(dict(enumerate(map(score_text, texts))), abs=1e-6)


def test_keeps_all_discriminative_ngrams_as_features(spark):
    toxic_terms = " ".join(f"q{n * 7919 % 100_000:05}x" for n in range(300))
    documents = [(n, corpus.prose(n, 900) + toxic_terms * (n % 2)) for n in range(40)]
    assert len(train(spark, documents, [(n, n % 2) for n in range(40)]).buckets) > 4000


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_drops_no_rows(spark, label):
    single_class_model = train(spark, DOCUMENTS[:30], [(n, label) for n in range(30)])
    assert (
        toxicity.drop_toxic(
            corpus.table(spark, DOCUMENTS[:30]), single_class_model
        ).count()
        == 30
    )


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [-2 * (1 - x) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimize(rosenbrock, np.zeros(2), 500, 1e-14) == pytest.approx(
        [1, 1], abs=1e-4
    )
