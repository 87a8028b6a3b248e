"""Tests for exact deduplication against SQL and Python references, including frequent digests."""

import pytest

from scoopflow.llm import exact_dedup, queries
from tests.llm import corpus, plain
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_rows,
    count_shuffled_rows,
)

ROWS = [
    *((n, "hot  text" if n % 2 else "hot\ttext") for n in range(100, 400)),
    *((n, f"text {n // 2}") for n in range(400, 900)),
    *[(100, "hot\ttext")] * 3,
    *[(7, "repeated row")] * 2,
    (7, "same id"),
    (None, "hot text"),
    *[(None, "no id")] * 2,
    (9, None),
    (8, ""),
    (10, " hot text"),
]
EXPECTED_ROWS = [
    (100, "hot\ttext"),
    *((n, f"text {n // 2}") for n in range(400, 900, 2)),
    *[(7, "repeated row"), (7, "same id"), (None, "no id"), (8, ""), (10, " hot text")],
]


def test_report_matches_sql_and_python_references(spark, tmp_path, run_statement):
    folder = corpus.write_data_folder(
        tmp_path, documents=ROWS + corpus.edge_case_documents()
    )
    result = queries.exact_duplicates(spark, folder)
    columns, expected = run_statement(queries.EXACT_DUPLICATES_SQL, folder)
    assert result.columns == columns
    assert_same_rows(result, expected)
    assert_same_rows(
        result, plain.exact_duplicates(ROWS + corpus.edge_case_documents())
    )


@pytest.mark.parametrize("counters", [1, 40, 6000])
def test_keeps_one_row_per_text_for_any_broadcast_size(spark, counters):
    docs = corpus.table(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert_same_rows(corpus.unchanged(deduped_df, docs), EXPECTED_ROWS)
    report = collect_rows(exact_dedup.find_exact_duplicates(docs, counters))
    assert len(report) == len(ROWS) == sum(row[2] for row in report if row[3])
    assert_same_rows(
        [row[:1] for row in report if row[3]], [row[:1] for row in EXPECTED_ROWS]
    )


def test_summary_is_bounded_and_finds_frequent_digests(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MERGE_WIDTH", 3)
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'spread' WHEN id < 9000 THEN 'clustered' ELSE STRING(id) END"
    digests = spark.range(60_000, numPartitions=8).selectExpr(
        f"{digest_expr} AS text_sha256"
    )
    frequent = {
        digest
        for (digest,) in collect_rows(exact_dedup.find_frequent_digests(digests, 100))
    }
    assert {"spread", "clustered"} <= frequent and len(frequent) <= 100


def test_broadcast_dedup_precedes_single_shuffle_without_python_udfs(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "STRING(IF(id % 3 = 0, 0, id)) AS text"
    )
    plan = final_plan(exact_dedup.drop_exact_duplicates(docs))
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_dedup_shuffles_few_rows(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "STRING(id % 20000) AS text")
    assert count_shuffled_rows(exact_dedup.drop_exact_duplicates(docs)) < 300
