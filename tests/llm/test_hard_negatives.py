"""Tests for lookup-table inner products and triplet mining against brute-force references."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoopflow.functions.sql import with_sql_columns
from scoopflow.llm import hard_negatives
from scoopflow.llm.bit_planes import SubsetSumTables, pack_planes
from scoopflow.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm import plain
from tests.support import assert_same_rows

WHOLE_FLOATS = st.integers(-300, 300).map(float) | st.floats(-1e30, 1e30).map(np.floor)


def table(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>"
    )
    return with_sql_columns(
        df, **dict.fromkeys(("vector", "turn", "score", "rank", "id"), "'extra'")
    )


def make_synthetic_rows(n: int) -> list[tuple]:
    """Generate coarsely quantized vectors to force score ties.

    A third of the rows share one vector, and half share one label.
    """
    rng = random.Random(n)
    levels = [-0.51, -0.2, 0.0, 0.1, 0.3, 0.7]
    vectors = [rng.choices(levels, k=11) for _ in range(n)]
    return [(i, i % 2 * rng.randrange(9), vectors[i % 3 and i]) for i in range(n)]


@settings(deadline=None)
@given(*[st.lists(st.lists(WHOLE_FLOATS, max_size=20), min_size=1, max_size=4)] * 2)
def test_lookups_return_exact_inner_product(anchors, candidates):
    list_type = pa.list_(pa.float64())
    tables = SubsetSumTables(pa.array(anchors, list_type))
    for vector, packed in zip(
        candidates, pack_planes(pa.array(candidates, list_type)).to_pylist()
    ):
        shape = 1, packed["n_planes"], math.ceil(len(vector) / 8)
        scores = tables.scores(np.frombuffer(packed["planes"], np.uint8).reshape(shape))
        assert scores[:, 0].tolist() == [
            plain.inner_product(a, vector) for a in anchors
        ]


@pytest.mark.parametrize("block_rows", [30, hard_negatives.BLOCK_ROWS])
def test_triplets_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rows = make_synthetic_rows(300)
    edge_case_vectors = [
        None,
        [],
        [0.5],
        [0.1, None],
        [math.nan],
        [-math.inf],
        [1e30] * 11,
        [0.0] * 30,
    ]
    rows += [(1000 + n, n % 2, vector) for n, vector in enumerate(edge_case_vectors)]
    rows += [
        *rows[:10],
        (5, 99, [0.3]),
        (None, 0, [0.7] * 11),
        (2000, None, [0.7] * 11),
    ]
    rows += [(2001, 77, [0.3] * 11), (2002, 78, [0.3] * 11), (2003, 78, [-0.3] * 11)]
    anchors = rows[:: 4 if block_rows < 100 else 1] + rows[300:]
    expected = plain.mine_triplets(rows, anchors)
    assert len(expected) > 1000
    assert_same_rows(
        mine_hard_negatives(table(spark, rows), table(spark, anchors)), expected
    )


def test_custom_config_with_external_anchors(spark):
    rows = make_synthetic_rows(60)
    config_args = (2, 4, 10, 100, 1000)
    anchors = [(-n, *rest) for n, *rest in make_synthetic_rows(9)]
    triplets = mine_hard_negatives(
        table(spark, rows), table(spark, anchors), MiningConfig(*config_args)
    )
    assert_same_rows(triplets, plain.mine_triplets(rows, anchors, *config_args))


def test_empty_anchors_or_candidates_return_no_rows(spark):
    vectors_df = table(spark, make_synthetic_rows(5))
    empty_df = table(spark, [])
    assert (
        mine_hard_negatives(vectors_df, empty_df).isEmpty()
        and mine_hard_negatives(empty_df, vectors_df).isEmpty()
    )
