"""An inverted q-gram index that finds every key within a similarity cutoff of a query string.

Two strings whose matched characters reach the cutoff share a minimum number of q-grams, since each
unmatched character affects only a few. With grams in one global order, rarest first, the prefixes
of two such strings must overlap (prefix filtering; Chaudhuri, Ganti and Kaushik, "A primitive
operator for similarity joins", 2006). Only prefixes are indexed and probed, so frequent grams
rarely are. Extending the prefix by a few grams and raising the required overlap by the same amount
prunes coincidental matches.
"""

from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, let, summarize
from scoopflow.operators.balance import join_with_hot_keys, prepare_lookup
from scoopflow.workspace import save_table

# Prevents floating-point rounding from rejecting a pair that meets a bound exactly.
FLOAT_TOLERANCE = 1e-9
EXTRA_GRAMS = 3


class NGramIndex:
    """An index of a column's distinct values, keyed by their rarest q-grams."""

    def __init__(self, keys_df: DataFrame, key: str, cutoff: float):
        self._cutoff = cutoff - FLOAT_TOLERANCE
        # Use the largest q for which even the least similar match is guaranteed to share a gram.
        self._q = max(q for q in (1, 2, 3) if (2 * q - 1) * self._cutoff > 2 * (q - 1))
        self._keys = _distinct_values_with_ids(keys_df, key)
        grams_df = save_table(self._grams(self._keys))
        self._uses = prepare_lookup(
            summarize(grams_df.groupBy("gram"), uses="count(*)")
        )
        prefix_df = self._first_grams(
            join_with_hot_keys(grams_df, self._uses, "gram", "uses")
        )
        postings_df = prefix_df.toDF(
            "key_id", "key_length", "gram", "key_left", "key_n"
        )
        self._postings = prepare_lookup(postings_df)

    def candidates(self, texts_df: DataFrame, text_col: str) -> DataFrame:
        """Return distinct (``text_col``, ``_key``) pairs, a superset of those within the cutoff."""
        texts_df = _distinct_values_with_ids(texts_df, text_col)
        prefix_df = self._first_grams(
            self._grams(texts_df).join(self._uses, "gram", "left")
        )
        total_length = "(length + key_length)"
        length_filter = (
            f"least(length, key_length) >= {self._cutoff}D * {total_length} / 2"
        )
        # At their first shared grams, both strings need enough grams left to reach the overlap.
        min_overlap = self._least_shared(total_length)
        position_filter = f"least(n_left, key_left) >= {min_overlap} - {EXTRA_GRAMS}"
        shared_grams_df = prefix_df.join(self._postings, "gram").where(
            f"{length_filter} AND {position_filter}"
        )
        grouped_pairs = shared_grams_df.groupBy("id", "length", "key_id", "key_length")
        return (
            summarize(grouped_pairs, n_met="sum(least(n, key_n))")
            .where(f"n_met >= least({min_overlap}, {EXTRA_GRAMS + 1})")
            .join(texts_df, "id")
            .join(self._keys.toDF("key_id", "_key"), "key_id")
            .selectExpr(f"value AS {text_col}", "_key")
        )

    @property
    def _padding(self) -> int:
        return max(self._q - 1, 1)

    def _n_grams(self, length: str) -> str:
        return f"({length} + {2 * self._padding - self._q + 1})"

    def _least_shared(self, total_length: str) -> str:
        """Build SQL for the minimum gram overlap of two matching strings of this total length."""
        return self._n_grams(
            f"{(2 * self._q - 1) * self._cutoff / 2 - self._q + 1}D * {total_length}"
        )

    def _grams(self, texts_df: DataFrame) -> DataFrame:
        pad = f"'{'^' * self._padding}'"
        gram_expr = " || ".join(f"c[i + {offset}]" for offset in range(self._q))
        grams_expr = f"transform(sequence(0, size(c) - {self._q}), i -> {gram_expr})"
        grams_expr = let("c", f"split({pad} || value || {pad}, '')", grams_expr)
        gram_arrays_df = texts_df.selectExpr(
            "id", "length(value) AS length", f"{grams_expr} AS grams"
        )
        return gram_arrays_df.selectExpr("id", "length", "explode_outer(grams) AS gram")

    def _first_grams(self, grams_df: DataFrame) -> DataFrame:
        """Return each string's prefix grams, with the number of grams remaining at each one.

        The prefix is long enough to overlap with the string's shortest possible match.
        """
        position_expr = (
            "row_number() OVER (PARTITION BY id ORDER BY uses NULLS FIRST, gram) - 1"
        )
        ranked_df = with_sql_columns(
            grams_df, n_left=f"{self._n_grams('length')} - ({position_expr})"
        )
        min_overlap = self._least_shared(f"length * 2 / {2 - self._cutoff}D")
        prefix_df = ranked_df.where(
            f"n_left >= {min_overlap} - {EXTRA_GRAMS} AND uses IS NOT NULL"
        )
        return summarize(
            prefix_df.groupBy("id", "length", "gram"),
            n_left="max(n_left)",
            n="count(*)",
        )


def _distinct_values_with_ids(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` with a hash ``id``, so gram rows need not carry the text."""
    values_df = df.selectExpr(f"{column} AS value").dropna().distinct()
    return save_table(values_df.selectExpr("unhex(sha2(value, 256)) AS id", "value"))
