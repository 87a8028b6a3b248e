"""Tests for SimHash against reference fingerprints and all-pairs connected components."""

import random

import pytest

from scoopflow.llm import simhash
from tests.llm import corpus, plain
from tests.plain.values import clusters
from tests.support import assert_same_rows, make_df, collect_rows


def near_duplicate_chains() -> list[str]:
    """Generate chains of texts in which each text differs from the previous one by one word."""
    rng, texts = random.Random(0), []
    for chain_id in range(4):
        words = corpus.prose(chain_id, 300).split()
        for step in range(25):
            words[rng.randrange(len(words))] = f"edit{step}"
            texts.append(" ".join(words))
    return texts + [texts[3].upper(), *[texts[40]] * 50]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_edges_are_within_max_distance_and_components_match_reference(
    spark, max_distance
):
    rng = random.Random(max_distance)
    values = {0, 2**63, 2**64 - 1}
    while len(values) < 120:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(54, 64), rng.randint(1, 3))
        )
        values.add(rng.choice(sorted(values)) ^ flip_mask >> rng.choice([0, 0, 30, 54]))
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    edges_df = simhash.find_hamming_edges(
        make_df(spark, signed_rows, "fingerprint BIGINT"), max_distance
    )
    edges = [(a % 2**64, b % 2**64) for a, b in collect_rows(edges_df)]
    assert all((a ^ b).bit_count() <= max_distance for a, b in edges)
    component_ids = {
        value: min(group) for group in clusters(values, edges) for value in group
    }
    assert component_ids == plain.connected_components(
        {value: value for value in values}, max_distance
    )


def test_keeps_one_row_per_cluster(spark):
    first, second, third = (corpus.prose(seed) for seed in range(3))
    expected = [(5, first), (5, second), (None, third), (1, None)]
    duplicates = [
        (5, first),
        (6, first.replace("k", "K")),
        (None, second),
        (None, third),
        (2, " "),
    ]
    docs = corpus.table(spark, expected + duplicates)
    assert_same_rows(
        corpus.unchanged(simhash.drop_near_duplicates(docs), docs), expected
    )
    assert_same_rows(
        simhash.find_near_duplicates(docs).drop("fingerprint"),
        [(5, 5)] * 3 + [(6, 5), (None, 5), (None, None), (None, None), (1, 1), (2, 1)],
    )


def test_custom_shingle_length(spark):
    texts = ["a b c d", "a b c d e f a b c d e"]
    fingerprints = make_df(spark, zip(texts), "text STRING").select(
        simhash.fingerprint("text", 5)
    )
    assert [value % 2**64 for (value,) in collect_rows(fingerprints)] == [
        plain.simhash(t, 5) for t in texts
    ]
