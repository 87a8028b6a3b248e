"""Named queries that run the corpus operators on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``benchmark`` as ``<name>.parquet``.
Large outputs are reported as hashes, which makes runs easy to compare.
"""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from scoopflow.functions.sql import with_sql_columns
from scoopflow.llm import packing, quality, secret_scan, sentence_pieces, toxicity
from scoopflow.llm.decontamination import find_contamination
from scoopflow.llm.exact_dedup import find_exact_duplicates
from scoopflow.llm.line_dedup import remove_common_lines
from scoopflow.llm.main_text import extract_main_text, general_content_model
from scoopflow.llm.simhash import find_near_duplicates
from scoopflow.llm.tokens import TokenizerModel
from scoopflow.llm.url_filter import SiteRule, classify_urls

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_EOS_ID = 2

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

# Selects the 20% of documents held out for evaluating the toxicity classifier.
HOLDOUT_CONDITION = "coalesce(crc32(BINARY(STRING(doc_id))) % 5 = 0, false)"

# DuckDB reference SQL for three of the queries, written for readability rather than scale.
_SQL_DIR = resources.files("scoopflow.llm") / "sql"
EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_duplicates.sql").read_text("utf-8")
COMMON_LINES_SQL = (_SQL_DIR / "common_lines.sql").read_text("utf-8")
BENCHMARK_OVERLAPS_SQL = (_SQL_DIR / "benchmark_overlaps.sql").read_text("utf-8")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality verdict for its language and source."""
    verdicts = quality.evaluate_quality(read_corpus(spark, data_dir, "documents"))
    return verdicts.drop("n_lines", "n_capital_words")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return with_sql_columns(
        clusters, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash pattern matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    pattern_spans = f"filter(spans, s -> s.kind <> '{secret_scan.RANDOM_KIND}')"
    count_exprs = (
        f"BIGINT(size(filter(spans, s -> s.kind = '{pattern.kind}'))) AS n_{pattern.kind}"
        for pattern in secret_scan.SECRET_PATTERNS
    )
    docs = read_corpus(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, whole_matches=True).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the site rule or keywords that decided it."""
    return classify_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document by line-level deduplication.

    A line that appears in five or more documents is kept only in the last of them.
    """
    docs = read_corpus(spark, data_dir, "documents")
    return remove_common_lines(docs, min_chars=40, min_docs=5, keep="last").selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the holdout labels."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "INT(score >= 0.5) AS predicted",
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model = sentence_pieces.SentencePieceModel(
        _resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    docs = read_corpus(spark, data_dir, "documents")
    return sentence_pieces.round_trip_documents(docs, model).selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    return packing.pack_documents(docs, load_packing_tokenizer(tokenizer_dir)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the general-purpose content model."""
    return extract_main_text(
        read_corpus(spark, data_dir, "pages"), general_content_model()
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        read_corpus(spark, data_dir, "documents"), benchmark
    ).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def load_packing_tokenizer(tokenizer_dir: str | None = None) -> TokenizerModel:
    """Load the sequence packing tokenizer from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return TokenizerModel(
        _resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir), PACKING_EOS_ID
    )


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, repartitioning across all cores if it fits in a single input split."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    n_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    fits_one_split = (
        n_bytes <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if fits_one_split else df
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
