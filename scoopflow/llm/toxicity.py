"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams" (2012). Spark counts the hashed n-grams of toxic
and clean examples and selects those that are significantly more common in toxic ones. Their counts,
multiplied by the log-count ratios, are the features of a logistic regression fitted on executors.

N-grams span at most one word and its two boundaries, so a batch processes each distinct word once.
Weights are non-negative, so benign padding can dilute toxic content but cannot cancel it out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import summarize
from scoopflow.llm.batches import frugal, group_into_lists, map_text_batches, slices
from scoopflow.llm.fitting import minimize
from scoopflow.operators.balance import repartition_across_cores
from scoopflow.session import limit_arrow_batch_size
from scoopflow.workspace import materialize, materialize_with_metrics

MAX_NGRAM_LENGTH = 10
BUCKET_BITS = 22
COUNT_SEGMENTS = 64

# A feature must be at least twice as common in toxic texts, and pass a G-test at the 1% level.
MIN_LOG_RATIO = np.log(2)
MIN_CHI_SQUARED = 6.63
REGULARIZATION_STRENGTH = 10.0

# Each step scans the examples with at most TRAINING_TASKS tasks, each returning one gradient.
TRAINING_STEPS = 18
TRAINING_TASKS = 32

# Training uses smaller slices because it keeps full bucket tables in memory alongside the n-grams.
_TRAINING_WEIGHT = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = (
    "segment INT, toxic BOOLEAN, total DOUBLE, buckets ARRAY<INT>, counts ARRAY<INT>"
)
_VECTORS_SCHEMA = "toxic BOOLEAN, features ARRAY<INT>, values ARRAY<FLOAT>"


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram ``buckets``, their log-count ``ratios`` and the fitted ``weights``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. The score depends only on the text."""
        return map_text_batches(self._score_texts, text, "DOUBLE")

    @cached_property
    def _bucket_weights(self) -> np.ndarray:
        table = np.zeros(2**BUCKET_BITS, np.float32)
        table[self.buckets] = self.ratios * self.weights
        return table

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        text_indices, word_indices, words = _tokenize(texts)
        word_scores = np.zeros(len(words))
        for ngram_words, ngram_buckets in _hash_ngrams(words):
            word_scores += np.bincount(
                ngram_words, self._bucket_weights[ngram_buckets], len(words)
            )
        text_scores = np.bincount(
            text_indices, word_scores[word_indices], len(texts)
        ) * _length_scale(texts)
        return pa.array(_sigmoid(text_scores + self.bias))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks as 1 or 0.

    The model is fitted to at most ``max_examples`` full texts, half per class, sampled by the hash
    of their id. Both classes have equal total weight. Every n-gram associated with toxicity is a
    feature. Only the model is collected, and its size is bounded by the number of hash buckets.

    Null labels, null ids and labels without a document are skipped. An id with both labels is
    treated as toxic, and duplicate texts count once. If no feature separates the classes, for
    example when one class has no examples, every text scores close to zero.
    """
    limit_arrow_batch_size(docs.sparkSession)
    repartitioned = repartition_across_cores(
        _sample_examples(docs, labels, max_examples), "doc_id"
    )
    examples = materialize(repartitioned.sortWithinPartitions("doc_id"))
    counts = examples.mapInArrow(_count_ngrams, _COUNTS_SCHEMA)
    toxic_ngrams = counts.groupBy("segment").applyInArrow(
        _select_toxic_ngrams, "bucket BIGINT, ratio DOUBLE"
    )
    features = toxic_ngrams.toArrow().sort_by("bucket")
    buckets = features["bucket"].to_numpy()
    ratios = features["ratio"].to_numpy()
    if not len(buckets):
        return ToxicityModel(buckets, ratios, np.zeros(0), bias=-10.0)
    vectors = examples.mapInArrow(partial(_vectorize, buckets, ratios), _VECTORS_SCHEMA)
    return ToxicityModel(
        buckets, ratios, *_fit_logistic_regression(vectors, len(buckets))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for every document.

    Null and empty texts get the model's minimum score. Rows are scored independently, so null or
    duplicate ids are allowed. Other columns are ignored. Empty input gives empty output.
    """
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns unchanged."""
    return docs.where(model.score("text") < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``toxic`` and ``text`` examples, selecting one id per text before shuffling any text."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = summarize(
        matched_labels.groupBy("doc_id"), toxic="max(INT(toxic)) > 0"
    )
    class_samples = [
        doc_labels.where(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples // 2)
        for condition in ("toxic", "NOT toxic")
    ]
    texts = docs.selectExpr(
        "doc_id", "coalesce(text, '') AS text", "xxhash64(text) AS text_hash"
    )
    labelled = texts.join(F.broadcast(DataFrame.union(*class_samples)), "doc_id")
    hashes = summarize(labelled.groupBy("doc_id", "toxic"), text_hash="max(text_hash)")
    sample_keys = summarize(hashes.groupBy("text_hash", "toxic"), doc_id="min(doc_id)")
    examples = texts.join(F.broadcast(sample_keys), ["doc_id", "text_hash"])
    return examples.dropDuplicates(["doc_id"]).select("doc_id", "toxic", "text")


@frugal
def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts per label, in segments. Each word counts once per text."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    for batch in batches:
        for row_slice in slices(batch["text"], _TRAINING_WEIGHT):
            text_indices, word_indices, words = _tokenize(batch["text"][row_slice])
            text_indices, word_indices, _ = _count_distinct_pairs(
                text_indices, word_indices
            )
            labels = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            doc_freqs = [
                np.bincount(word_indices[labels == label], minlength=len(words))
                for label in (0, 1)
            ]
            for ngram_words, ngram_buckets in _hash_ngrams(words):
                for label in (0, 1):
                    np.add.at(
                        counts[label],
                        ngram_buckets,
                        doc_freqs[label].astype(np.int32)[ngram_words],
                    )
    for toxic, label_counts in zip((False, True), counts):
        if label_counts.any():
            yield from _iter_count_segments(toxic, label_counts)


def _iter_count_segments(toxic: bool, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield one label's counts a segment at a time, to avoid copying the whole array."""
    total = float(counts.sum())
    for segment_id, segment in enumerate(counts.reshape(COUNT_SEGMENTS, -1)):
        nonzero_indices = np.flatnonzero(segment).astype(np.int32)
        yield pa.record_batch(
            {
                "segment": [np.int32(segment_id)],
                "toxic": [toxic],
                "total": [total],
                "buckets": [nonzero_indices + segment_id * len(segment)],
                "counts": [segment[nonzero_indices]],
            }
        )


def _select_toxic_ngrams(segment: pa.Table) -> pa.Table:
    """Sum one segment's partial counts and keep the n-grams associated with toxicity."""
    is_toxic = segment["toxic"].to_numpy()
    totals = segment["total"].to_numpy()
    toxic_prior = (totals[is_toxic].sum() + 1) / (totals.sum() + 2)
    buckets, bucket_indices = np.unique(
        pc.list_flatten(segment["buckets"]), return_inverse=True
    )
    counts = pc.list_flatten(segment["counts"]).to_numpy()
    toxic_mask = np.repeat(is_toxic, pc.list_value_length(segment["buckets"]))
    toxic_counts, clean_counts = (
        np.bincount(bucket_indices, counts * mask) for mask in (toxic_mask, ~toxic_mask)
    )

    ratios = np.log(toxic_counts / toxic_prior + 1) - np.log(
        clean_counts / (1 - toxic_prior) + 1
    )
    g_statistic = 2 * sum(
        observed
        * np.log(np.maximum(observed, 1) / (prior * (toxic_counts + clean_counts)))
        for observed, prior in (
            (toxic_counts, toxic_prior),
            (clean_counts, 1 - toxic_prior),
        )
    )
    candidates = pa.table({"bucket": buckets.astype(np.int64), "ratio": ratios})
    return candidates.filter(
        (ratios >= MIN_LOG_RATIO) & (g_statistic >= MIN_CHI_SQUARED)
    )


@frugal
def _vectorize(
    buckets: np.ndarray, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse vector per example: n-gram counts times their ratios, normalised for length."""
    bucket_to_feature = np.zeros(2**BUCKET_BITS, np.int32)
    bucket_to_feature[buckets] = np.arange(1, len(buckets) + 1)
    for batch in batches:
        for row_slice in slices(batch["text"], _TRAINING_WEIGHT):
            texts = batch["text"][row_slice]
            text_indices, word_indices, words = _tokenize(texts)
            lookups = [
                np.stack([word, bucket_to_feature[bucket] - 1])
                for word, bucket in _hash_ngrams(words)
            ]
            ngram_words, ngram_features = np.concatenate(
                [pairs[:, pairs[1] >= 0] for pairs in lookups], axis=1
            )
            order = np.argsort(ngram_words)
            token_features = group_into_lists(
                ngram_words[order], ngram_features[order], len(words)
            ).take(word_indices)
            rows, features, counts = _count_distinct_pairs(
                np.repeat(text_indices, token_features.value_lengths()),
                token_features.flatten().to_numpy(),
            )
            values = counts * ratios[features] * _length_scale(texts)[rows]
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"][row_slice],
                    "features": group_into_lists(
                        rows, features.astype(np.int32), len(texts)
                    ),
                    "values": group_into_lists(
                        rows, values.astype(np.float32), len(texts)
                    ),
                }
            )


def _fit_logistic_regression(
    vectors: DataFrame, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its weights and bias.

    Optimising the square roots of the weights keeps the weights non-negative.
    """
    vectors, class_counts = materialize_with_metrics(
        vectors, n_toxic="count_if(toxic)", n_clean="count_if(NOT toxic)"
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    vectors = vectors.coalesce(min(n_cores, TRAINING_TASKS))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = params[:-1]
        weights = params[:-1] ** 2
        partition_fn = partial(
            _compute_loss_and_gradient,
            weights,
            params[-1],
            class_counts["n_clean"] / class_counts["n_toxic"],
        )
        partial_sums = vectors.mapInArrow(partition_fn, "sums BINARY").collect()
        sums = sum(np.frombuffer(row.sums) for row in partial_sums)
        gradient = np.append(
            2 * sqrt_weights * (sums[2:] + REGULARIZATION_STRENGTH * weights), sums[1]
        )
        return sums[0] + REGULARIZATION_STRENGTH * weights @ weights / 2, gradient

    best_params = minimize(
        objective, np.append(np.full(n_features, 0.1), -3), TRAINING_STEPS
    )
    return best_params[:-1] ** 2, float(best_params[-1])


def _compute_loss_and_gradient(
    weights: np.ndarray,
    bias: float,
    toxic_weight: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums of the loss, the bias gradient and the weight gradients."""
    sums = np.zeros(2 + len(weights))
    for batch in batches:
        toxic = np.asarray(batch["toxic"])
        rows = pc.list_parent_indices(batch["features"])
        features, values = (
            batch[name].flatten().to_numpy() for name in ("features", "values")
        )
        logits = np.bincount(rows, values * weights[features], len(toxic)) + bias
        sample_weights = np.where(toxic, toxic_weight, 1)
        errors = sample_weights * (_sigmoid(logits) - toxic)
        sums[:2] += (
            sample_weights @ np.logaddexp(0, np.where(toxic, -logits, logits)),
            errors.sum(),
        )
        sums[2:] += np.bincount(features, values * errors[rows], len(weights))
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's text index and dictionary index, and the dictionary of distinct words."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return (
        pc.list_parent_indices(tokens).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of the n-grams, one n-gram length at a time.

    Punctuation is treated as a word boundary.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")
    joined = " ".join(["", *normalized.to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(normalized).to_numpy() + 1
    )
    starts = np.arange(len(code_points) - 1)
    hashes = (code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]) * _HASH_MULTIPLIER
    for length in range(3, MAX_NGRAM_LENGTH + 1):
        can_extend = code_points[starts + length - 2] != ord(" ")
        starts = starts[can_extend]
        hashes = (
            hashes[can_extend] + code_points[starts + length - 1]
        ) * _HASH_MULTIPLIER
        yield word_indices[starts], (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
            np.int32
        )


def _count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two arrays of small integers, with their counts."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _length_scale(texts: pa.Array) -> np.ndarray:
    """Return the smoothed inverse square root of the length, scaled to about 1 for a page of text."""
    return np.sqrt(2000 / (pc.utf8_length(texts).to_numpy() + 300.0))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
