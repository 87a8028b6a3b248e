"""Document quality filtering with adaptive thresholds per language and source.

Signal distributions vary between groups: German words are long, and source code is full of
symbols. Each signal is therefore summarised in a quantile sketch per language and source (the
``kind`` column), and a document fails if it falls far outside its group's interquartile range.
Unlike a percentile cutoff, these outlier fences remove nothing from a clean source. Every group,
however small, gets its thresholds from its own sketch only.

The sketches count values in buckets of equal relative width (Masson, Rim and Lee, "DDSketch",
2019). They are stored as plain rows and merge by summing counts, within a job or across jobs, so
the result does not depend on how the data is partitioned.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.llm.batches import map_text_batches, to_utf8_bytes
from scoopflow.operators.balance import prepare_lookup
from scoopflow.workspace import save_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
)
SYMBOLS = b"#*$%&|<>"

# Relative error bound of the quantiles. Values below SKETCH_MIN_VALUE are clamped to it.
SKETCH_RELATIVE_ERROR = 0.01
SKETCH_MIN_VALUE = 1e-4
_BUCKET_RATIO = (1 + SKETCH_RELATIVE_ERROR) / (1 - SKETCH_RELATIVE_ERROR)


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative text metric, as SQL over ``COUNT_COLUMNS``, where high values are bad.

    The sketches record ``value + step``, where ``step`` is the increase that one more occurrence
    would cause. This smoothing is needed because a short text with no symbols only shows that they
    are rare. Without it, the quartiles of a group where most texts have none would be equal, and a
    single symbol would be an outlier.
    """

    name: str
    value: str
    step: str = "0"
    low_is_bad: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the signals with learned thresholds.

    The ``tail`` and ``1 - tail`` quantiles define a group's typical range. Its thresholds lie
    ``reach`` times the width of that range beyond those quantiles.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 0.25
    reach: float = 8.0
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars / n_words", low_is_bad=True),
        QualitySignal("symbols", "n_symbols / n_words", "1 / n_words"),
        QualitySignal("capitals", "n_capital_words / n_words", "1 / n_words"),
        QualitySignal("repeated_lines", "n_dup_lines / n_lines", "1 / n_lines"),
        QualitySignal("repeated_words", "n_repeat_words / n_words", "6 / n_words"),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` per row.

    ``outliers`` lists the signals outside their thresholds; the bounds are inclusive. Null and
    empty texts have no words and fail the base rules. A null ``lang`` or ``source`` forms its own
    group. Duplicate rows are all counted and each produces an output row. Other columns are
    ignored, and empty input returns an empty result.
    """
    metrics_df = save_table(compute_text_metrics(docs, rules).drop("document"))
    thresholds = learn_thresholds(sketch_signals(metrics_df, rules), rules)
    evaluated_df = apply_thresholds(metrics_df, thresholds, rules)
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    The texts are scanned twice to avoid shuffling them.
    """
    metrics_df = compute_text_metrics(docs, rules)
    thresholds = learn_thresholds(sketch_signals(metrics_df, rules), rules)
    return (
        apply_thresholds(metrics_df, thresholds, rules)
        .where("kept")
        .select("document.*")
    )


def compute_text_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``document``, ``COUNT_COLUMNS`` and ``base_failed`` per row."""
    counts_type = pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64()))
    counts = map_text_batches(
        lambda texts: pa.array(map(_compute_counts, to_utf8_bytes(texts)), counts_type),
        "text",
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )
    df = docs.select(
        "doc_id",
        F.struct("lang", "source").alias("kind"),
        F.struct("*").alias("document"),
        counts.alias("counts"),
    )
    too_short = f"n_words < {max(rules.min_words, 1)}"
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    df = df.select("doc_id", "kind", "document", "counts.*")
    return with_sql_columns(df, base_failed=f"{too_short} OR {too_repetitive}")


def sketch_signals(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Build quantile sketches over the texts that pass the base rules.

    Returns ``kind``, ``signal``, ``bucket`` and ``count``. Sketches are mergeable: the union of
    two results is the sketch of the combined corpora.
    """
    stack_args = ", ".join(
        f"{literal(signal.name)}, DOUBLE(({signal.value}) + {signal.step})"
        for signal in rules.signals
    )
    signals_df = metrics_df.where("NOT base_failed").selectExpr(
        "kind", f"stack({len(rules.signals)}, {stack_args}) AS (signal, value)"
    )
    bucket = (
        f"ceil(ln(greatest(value, {SKETCH_MIN_VALUE}D)) / {math.log(_BUCKET_RATIO)}D)"
    )
    return (
        with_sql_columns(signals_df, bucket=bucket)
        .groupBy("kind", "signal", "bucket")
        .count()
    )


def learn_thresholds(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per ``kind``, with each signal's ``low`` and ``high`` bounds in ``limits``.

    The bounds are widened by the sketch's error, so the only document in a group always passes.
    """
    bucket_value = f"pow({_BUCKET_RATIO}D, bucket) * {1 - SKETCH_RELATIVE_ERROR}D"
    quantiles = (
        f"percentile({bucket_value}, array({rules.tail}D, {1 - rules.tail}D), count)"
    )
    quantiles_df = with_sql_columns(
        summarize(sketches.groupBy("kind", "signal"), ends=quantiles),
        lower=f"ends[0] / {1 + SKETCH_RELATIVE_ERROR}D",
        upper=f"ends[1] / {1 - SKETCH_RELATIVE_ERROR}D",
    )

    def build_bounds_expr(signal: QualitySignal) -> str:
        margin = f"{rules.reach}D * (upper - lower)"
        low = f"lower - {margin}" if signal.low_is_bad else "0D"
        bounds = f"struct({low} AS low, upper + {margin} AS high)"
        return f"max({bounds}) FILTER (WHERE signal = {literal(signal.name)}) AS {signal.name}"

    limits = ", ".join(map(build_bounds_expr, rules.signals))
    return summarize(quantiles_df.groupBy("kind"), limits=f"struct({limits})")


def apply_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add ``outliers`` and ``kept``. Only the base rules apply to groups without thresholds."""
    checks = ", ".join(
        f"IF({signal.value} NOT BETWEEN limits.{signal.name}.low AND limits.{signal.name}.high, "
        f"{literal(signal.name)}, NULL)"
        for signal in rules.signals
    )
    joined_df = metrics_df.join(prepare_lookup(thresholds), "kind", "left")
    flagged_df = with_sql_columns(
        joined_df, outliers=f"IF(base_failed, array(), array_compact(array({checks})))"
    )
    return with_sql_columns(
        flagged_df, kept="NOT base_failed AND size(outliers) = 0"
    ).drop("limits")


def _compute_counts(text: bytes) -> tuple[int, ...]:
    """Compute ``COUNT_COLUMNS`` for a text. Splits on ASCII whitespace and skips blank lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        sum(map(str.isupper, text.decode().split())),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int32, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, (1, 1, 1)))
