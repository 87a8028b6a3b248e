"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Its result is
checkpointed to Parquet and read back, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns, including any extra ones.

Texts are never truncated, and empty input produces empty output. Repeated rows count as exact
duplicates and are packed once. Among duplicates, non-null ids take precedence over null ids.
"""

from pyspark.sql import DataFrame, SparkSession

from scoopflow.llm.exact_dedup import drop_exact_duplicates
from scoopflow.llm.packing import pack_documents
from scoopflow.llm.queries import load_packing_tokenizer, read_corpus
from scoopflow.llm.secret_scan import mask_secrets
from scoopflow.llm.simhash import drop_near_duplicates
from scoopflow.llm.toxicity import drop_toxic, train_toxicity
from scoopflow.workspace import save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Null and empty texts get the lowest score. If either class has no examples, all rows are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows. Null texts and texts without secrets are unchanged."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Null text yields only EOS."""
    return pack_documents(docs, load_packing_tokenizer()).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir))
    return docs
