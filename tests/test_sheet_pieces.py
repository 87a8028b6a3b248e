"""Tests that file batches are parsed in small chunks to limit memory use. Uses synthetic files."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoopflow.functions import delimited
from tests.support import make_df, collect_rows

N_FILES, N_RECORDS = 1000, 100
TEXTS = [f"Name,{n}\n" + f"{'Limón ' * 12}, {n}\n" * N_RECORDS for n in range(N_FILES)]


@pytest.fixture
def in_process(monkeypatch) -> None:
    """Patch `arrow_udf` to run a parser on Arrow arrays as a single batch, without Spark."""

    def fake_arrow_udf(func, _):
        return lambda *arrays: func(iter([arrays if len(arrays) > 1 else arrays[0]]))

    monkeypatch.setattr(F, "arrow_udf", fake_arrow_udf)


def test_parse_sheet_yields_small_chunks(in_process):
    texts = pa.array(TEXTS)
    chunks = list(
        delimited.parse_sheet(texts, pa.repeat(",", N_FILES), as_written=True)
    )
    assert sum(map(len, chunks)) == N_FILES
    assert max(chunk.nbytes for chunk in chunks) < texts.nbytes / 3


def test_parse_sheet_preserves_row_alignment_across_chunks(spark):
    files_df = make_df(spark, enumerate(TEXTS), "n INT, text STRING").coalesce(1)
    parsed_df = files_df.withColumn("split", delimited.parse_sheet("text", F.lit(",")))
    actual_df = parsed_df.selectExpr(
        "n", "size(split.tokens)", f"split.tokens[{N_RECORDS}][1]"
    )
    assert sorted(collect_rows(actual_df)) == [
        (n, N_RECORDS + 1, str(n)) for n in range(N_FILES)
    ]


def test_parse_csv_with_header_yields_small_chunks(in_process):
    texts = pa.array(TEXTS)
    chunks = list(delimited.parse_csv_with_header(texts))
    assert sum(map(len, chunks)) == N_FILES
    assert max(chunk.nbytes for chunk in chunks) < texts.nbytes / 3


def test_parse_csv_with_header_preserves_row_alignment_across_chunks(spark):
    files_df = make_df(spark, enumerate(TEXTS), "n INT, text STRING").coalesce(1)
    parsed_df = files_df.withColumn("split", delimited.parse_csv_with_header("text"))
    actual_df = parsed_df.selectExpr(
        "n", "size(split.records)", "split.header[1]", "split.records[0][1]"
    )
    assert sorted(collect_rows(actual_df)) == [
        (n, N_RECORDS, str(n), str(n)) for n in range(N_FILES)
    ]
