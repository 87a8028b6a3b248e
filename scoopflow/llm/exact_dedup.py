"""Exact deduplication that avoids shuffling very large duplicate groups.

A Misra-Gries sketch finds candidate heavy hitters among the digests. An exact count verifies them
and picks the row to keep for each. Those rows are broadcast, so their duplicates are resolved
map-side. Only the remaining digests, none of which can be frequent, are shuffled. Everything runs
as Spark SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.llm.joins import ROW_KEY, filter_kept_documents
from scoopflow.workspace import save_table

SKETCH_COUNTERS = 6_000

# Number of per-partition sketches merged in each group.
MERGE_WIDTH = 128

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_COLLAPSIBLE_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_DIGEST = f"sha2(regexp_replace(coalesce(text, ''), {literal(_COLLAPSIBLE_WHITESPACE)}, ' '), 256)"
_DUPLICATE_WINDOW = "PARTITION BY text_sha256 ORDER BY row_key"


def find_exact_duplicates(
    docs: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared after collapsing runs of ASCII whitespace; null equals empty. Exactly one
    row per group is kept, the one with the smallest id, even if that row is duplicated. Null ids
    sort last. Other columns are ignored, and empty input returns no rows.
    """
    return _flag_duplicates(docs, counters).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged.

    Ties on id are broken by the text hash. Rows are selected using only digests, and very few
    texts are shuffled to apply the result.
    """
    return filter_kept_documents(docs, _flag_duplicates(docs, counters))


def find_frequent_digests(
    digests: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return at most ``counters`` values of ``text_sha256``, including the frequent ones.

    ``approx_top_k`` is Spark's Misra-Gries sketch (the variant in Anderson et al., "A
    high-performance algorithm for identifying frequent items in data streams", 2017): each task
    keeps a fixed number of counters and decrements them all when none is free. A digest can be
    missed only if it has less than about ``7 / counters`` of the rows. Only sketches are shuffled.
    """
    partition_groups = with_sql_columns(
        digests, tasks=f"spark_partition_id() DIV {MERGE_WIDTH}"
    ).groupBy("tasks")
    sketches = summarize(
        partition_groups, top=f"approx_top_k(text_sha256, {counters}, {counters})"
    )
    estimates = summarize(
        sketches.selectExpr("inline(top)").groupBy("item"), n_rows="sum(count)"
    )
    top_digests = estimates.orderBy(F.desc("n_rows"), "item").limit(counters)
    return top_digests.selectExpr("item AS text_sha256")


def _flag_duplicates(docs: DataFrame, counters: int) -> DataFrame:
    row_no = "monotonically_increasing_id() AS row_no"
    digests = save_table(
        docs.selectExpr("doc_id", f"{_DIGEST} AS text_sha256", ROW_KEY, row_no)
    )
    frequent_groups = _aggregate_frequent_groups(digests, counters)
    frequent_rows = digests.join(frequent_groups, "text_sha256").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "row_no = keep_row AS kept",
        "text_sha256",
        "row_key",
    )
    group_window = f"({_DUPLICATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    remaining_rows = digests.join(
        frequent_groups, "text_sha256", "left_anti"
    ).selectExpr(
        "doc_id",
        f"min(doc_id) OVER {group_window} AS keep_id",
        f"count(*) OVER {group_window} AS group_size",
        f"row_number() OVER ({_DUPLICATE_WINDOW}) = 1 AS kept",
        *("text_sha256", "row_key"),
    )
    return frequent_rows.union(remaining_rows)


def _aggregate_frequent_groups(digests: DataFrame, counters: int) -> DataFrame:
    """Return each candidate group's exact size and row to keep: at most ``counters`` small rows."""
    candidates = F.broadcast(find_frequent_digests(digests, counters))
    groups = summarize(
        digests.join(candidates, "text_sha256").groupBy("text_sha256"),
        group_size="count(*)",
        winner="min(struct(row_key, doc_id, row_no))",
    )
    duplicate_groups = groups.where("group_size > 1").selectExpr(
        "text_sha256",
        "group_size",
        "winner.doc_id AS keep_id",
        "winner.row_no AS keep_row",
    )
    return F.broadcast(save_table(duplicate_groups))
