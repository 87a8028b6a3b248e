"""Tests for line deduplication and its Bloom filter pre-filtering."""

import random

import pytest

from scoopflow.llm import bloom
from scoopflow.llm.line_dedup import remove_common_lines
from tests.llm import corpus
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows

BANNER = "This banner is long enough to count as a line."


def test_shuffles_only_documents_with_rare_duplicate_lines(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    text_expr = f"'{BANNER}' || CASE WHEN id < 50 THEN 'rare' WHEN id < 2000 THEN '' ELSE hex(id) END"
    result = remove_common_lines(
        spark.range(5000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert (
        count_shuffled_rows(result) < 150
        and result.where("n_dropped = 1").count() == 1998
    )


@pytest.mark.parametrize("max_filter_bytes", [1, bloom.MAX_FILTER_BYTES])
def test_handles_null_and_duplicate_ids_for_any_filter_size(spark, max_filter_bytes):
    rows = [
        *[(1, "shared\nown\nshared")] * 2,
        *[(2, "SHARED\nrest")] * 2,
        (2, "rest\nother\nshared"),
        (None, "shared"),
        (3, None),
    ]
    result = remove_common_lines(
        corpus.table(spark, rows), 3, 2, "first", max_filter_bytes
    )
    expected = [(1, "shared\nown\nshared", 3, 0), (2, "rest", 2, 1)] * 2
    expected += [(2, "rest\nother", 3, 1), (None, "", 1, 1), (3, "", 1, 0)]
    assert_same_rows(result, expected)


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    monkeypatch.setattr(bloom, "BATCHES_PER_PAIR", 2)
    # 1,000 values are duplicated in adjacent rows, and another 1,000 across partitions.
    value_expr = (
        "CASE WHEN id < 2000 THEN id DIV 2 WHEN id >= 39000 THEN id - 30000 ELSE id END"
    )
    df = spark.range(40_000, numPartitions=4).selectExpr(f"{value_expr} AS value")
    df = df.selectExpr("value", "unhex(sha2(STRING(value), 256)) AS digest")
    candidates = [
        value
        for (value,) in collect_rows(
            bloom.find_duplicate_candidates(df, 40_000).drop("digest")
        )
    ]
    duplicates = [
        value for value in candidates if value < 1000 or 9000 <= value < 10_000
    ]
    assert len(duplicates) == 4000 and len(candidates) < 4040
