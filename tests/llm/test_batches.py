"""Tests that a worker holds only a few MB of a corpus at a time. All texts are synthetic."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from scoopflow.llm import batches, toxicity
from tests.support import collect_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_TEXTS = 2000
TEXT_BYTES = 10_000
FEW_MB = 3 * 2**20


def single_partition_documents(spark) -> DataFrame:
    return spark.range(N_TEXTS, numPartitions=1).selectExpr(
        "id AS doc_id",
        f"rpad(id, {TEXT_BYTES}, IF(id % 2 = 0, ' kalo', ' ninny')) AS text",
    )


@pytest.fixture(autouse=True)
def stock_session(spark, configure) -> None:
    configure(MAX_BATCH_BYTES_KEY, "1m")
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def whole_batch(texts: pa.Array, weight: int = 1) -> list[slice]:
    if texts.nbytes > FEW_MB:
        raise MemoryError(f"a batch of {texts.nbytes} bytes")
    return [slice(0, len(texts))]


def test_map_text_batches_limits_arrow_batch_size(spark, monkeypatch):
    monkeypatch.setattr(batches, "slices", whole_batch)
    echoed_col = batches.map_text_batches(lambda texts: texts, "text", "STRING").alias(
        "echoed"
    )
    comparison_df = (
        single_partition_documents(spark)
        .select("text", echoed_col)
        .selectExpr("echoed = text")
    )
    assert collect_rows(comparison_df) == [(True,)] * N_TEXTS


def test_train_toxicity_limits_arrow_batch_size(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "slices", whole_batch)
    docs_df = single_partition_documents(spark)
    model = toxicity.train_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    )
    non_toxic_df = toxicity.drop_toxic(docs_df, model).select("doc_id")
    assert collect_rows(non_toxic_df) == [(n,) for n in range(0, N_TEXTS, 2)]


def test_slice_includes_text_that_crosses_size_limit(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    assert list(batches.slices(pa.array(["four", None, "four", "four"]))) == [
        slice(0, 4)
    ]
    assert list(batches.slices(pa.array(["x" * 25, "four"]))) == [
        slice(0, 1),
        slice(1, 2),
    ]


def test_count_ngrams_yields_one_segment_per_batch():
    examples = pa.record_batch({"toxic": [True, False], "text": ["ab", "c"]})
    output_batches = [batch.to_pylist() for batch in toxicity._count_ngrams([examples])]
    assert list(map(len, output_batches)) == [1] * 2 * toxicity.COUNT_SEGMENTS
    assert {(row["toxic"], row["total"]) for (row,) in output_batches} == {
        (True, 3),
        (False, 1),
    }
    assert sum(sum(row["counts"]) for (row,) in output_batches) == 4


def test_map_text_batches_uses_system_memory_pool(spark):
    def get_pool_backend(texts: pa.Array) -> pa.Array:
        return pa.array([pa.default_memory_pool().backend_name] * len(texts))

    docs_df = spark.sql("SELECT 'kalo' AS text")
    assert collect_rows(
        docs_df.select(batches.map_text_batches(get_pool_backend, "text", "STRING"))
    ) == [("system",)]


def test_task_releases_unused_memory_and_restores_default_pool(monkeypatch):
    monkeypatch.setattr(batches, "pa", mock_pa := Mock())
    assert list(batches.frugal(iter)([1, 2])) == [1, 2]
    mock_pa.set_memory_pool.assert_called_with(mock_pa.default_memory_pool())
    mock_pa.default_memory_pool().release_unused.assert_called_once()
    mock_pa.system_memory_pool().release_unused.assert_called_once()
