"""Test with synthetic files that Arrow batches stay within a few MB at any partition size."""

import pytest
from pyspark.sql import DataFrame

from scoopflow.functions import delimited
from scoopflow.plans.order_files.reading import split_order_files
from scoopflow.plans.sheets.reading import parse_sheets
from scoopflow.sources import files as file_source
from tests.support import collect_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_FILES = 1000
N_RECORDS = 100
RECORD_BYTES = 100
FEW_MB = 3 * 2**20


def single_partition_files(
    spark, n_files: int = N_FILES, n_records: int = N_RECORDS
) -> DataFrame:
    return spark.range(n_files, numPartitions=1).selectExpr(
        "id || '.csv' AS file_name",
        f"{n_records * RECORD_BYTES}L AS length",
        f"BINARY(repeat(rpad(id || ',', {RECORD_BYTES - 1}, 'x') || '\\n', {n_records})) content",
    )


@pytest.fixture(autouse=True)
def stock_session(spark, configure) -> None:
    configure(MAX_BATCH_BYTES_KEY, "1m")
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


@pytest.mark.parametrize(
    ("split", "n_records"),
    [(parse_sheets, "size(tokens)"), (split_order_files, "size(records) + 1")],
)
def test_files_are_parsed_in_small_batches(spark, monkeypatch, split, n_records):
    def check_batch_size(texts, *other_columns):
        if texts.nbytes > FEW_MB:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return [[texts, *other_columns]]

    monkeypatch.setattr(delimited, "_pieces", check_batch_size)
    assert (
        collect_rows(split(single_partition_files(spark)).selectExpr(n_records))
        == [(N_RECORDS,)] * N_FILES
    )


def test_files_are_written_in_small_batches(spark, monkeypatch, tmp_path):
    original_summarize = file_source.summarize
    batches = []

    def summarize_spy(written_df, **aggregates):
        batches.extend(collect_rows(written_df))
        return original_summarize(written_df, **aggregates)

    monkeypatch.setattr(file_source, "summarize", summarize_spy)
    assert (
        file_source.write_files(single_partition_files(spark), str(tmp_path)) == N_FILES
    )
    assert max(batches)[0] * N_RECORDS * RECORD_BYTES < FEW_MB


def test_file_exceeding_batch_limit_is_not_truncated(spark):
    parsed_df = parse_sheets(single_partition_files(spark, n_files=2, n_records=50_000))
    assert collect_rows(parsed_df.selectExpr("size(tokens)")) == [(50_000,)] * 2


def test_user_configured_batch_limit_is_preserved(spark, configure):
    configure(MAX_BATCH_BYTES_KEY, "123456")
    parse_sheets(single_partition_files(spark))
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "123456"
