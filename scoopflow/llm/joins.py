"""Join helpers that minimize shuffling for large rows and skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import with_sql_columns
from scoopflow.operators.key_sets import BloomFilter
from scoopflow.workspace import save_iteration

# Distinguishes rows even when ids are null or duplicated. Equal keys mean equal id and text.
ROW_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS row_key"
)

# Maximum number of keys to broadcast, and the minimum row count for a key to qualify.
MAX_HOT_KEYS = 20_000
HOT_KEY_THRESHOLD = 100


def select_hot_keys(table: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the rows for the hot keys, limited to the ``MAX_HOT_KEYS`` most frequent."""
    return (
        table.where(f"{count_col} >= {HOT_KEY_THRESHOLD}")
        .orderBy(F.desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner-join ``rows`` to a materialized lookup table with one small row per ``key``.

    ``count_col`` holds each key's frequency. Hot keys are broadcast, so their rows are not
    shuffled. The remaining keys use a shuffle join, and none of them can account for more than
    ``1 / MAX_HOT_KEYS`` of a large table.
    """
    hot_keys = F.broadcast(select_hot_keys(lookup, key, count_col))
    cold_rows = rows.join(hot_keys, key, "left_anti").join(lookup, key)
    return rows.join(hot_keys, key).unionByName(cold_rows)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is flagged as ``kept``, with minimal shuffling.

    A key flagged as both kept and dropped belongs to a duplicated row, of which one copy is kept.

    Rows that miss a Bloom filter of the dropped keys are kept without a shuffle. A second filter
    holds the first one's false positives, so candidates that miss it are dropped without a
    shuffle. Only rows that match both filters are shuffled for an exact join.
    """
    keep_flags, n_dropped = save_iteration(
        keep_flags.select("row_key", "kept"), "NOT kept"
    )
    drop_filter = BloomFilter(keep_flags.where("NOT kept").select("row_key"), n_dropped)
    false_positives, n_false_positives = save_iteration(
        drop_filter.passing(keep_flags.where("kept").select("row_key"))
    )

    keyed = drop_filter.mark(
        docs.selectExpr(ROW_KEY, "struct(*) AS document"), "suspect"
    )
    ambiguous = BloomFilter(false_positives, n_false_positives).passing(
        keyed.where("suspect")
    )
    # Joining on a struct read from a table would need a cast, which shuffles the texts again.
    ambiguous, false_positives = (
        with_sql_columns(df, row_key="STRING(row_key)")
        for df in (ambiguous, false_positives)
    )
    verified = ambiguous.dropDuplicates(["row_key"]).join(
        false_positives, "row_key", "left_semi"
    )
    return verified.select("document.*").union(
        keyed.where("NOT suspect").select("document.*")
    )


def sparse_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` to a sparse lookup. Rows that miss its Bloom filter skip the shuffle."""
    lookup, n_keys = save_iteration(lookup)
    marked = BloomFilter(lookup.select(key), n_keys).mark(rows, "suspect")
    joined = marked.where("suspect").join(lookup, key, "left")
    return joined.unionByName(
        marked.where("NOT suspect"), allowMissingColumns=True
    ).drop("suspect")
