"""Tests for salting null join keys to avoid skew. Uses synthetic data."""

from scoopflow.operators.balance import left_join_salting_nulls
from tests.support import assert_same_rows, make_df, collect_rows


def test_null_salted_join_matches_plain_left_join(spark):
    keys = ["a", "", "-3", None, None, "+a", "b"]
    df = make_df(
        spark, [*enumerate(keys), (None, None), (None, "a")], "n INT, key STRING"
    )
    lookup_df = make_df(
        spark, enumerate(["a", "a", "", None, "3", "-3", "-4"]), "value INT, key STRING"
    )
    expected_df = df.join(lookup_df, "key", "left").select("n", "key", "value")
    assert_same_rows(
        left_join_salting_nulls(df, lookup_df, "key", "n"), collect_rows(expected_df)
    )
