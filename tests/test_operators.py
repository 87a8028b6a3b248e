"""Tests that compare the generic operators with brute-force results, including on skewed keys."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from scoopflow.operators.balance import BROADCAST_BYTES_CONF, prepare_lookup
from scoopflow.operators.gram_index import NGramIndex
from scoopflow.operators.graph import resolve_chains
from scoopflow.operators.key_sets import KeySet
from scoopflow.operators.ordered import exact_median
from scoopflow.operators.spelling import (
    find_closest_key,
    file_by_length,
    single_edit_edges,
)
from tests.plain.values import clusters, nearest, one_edit_apart
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    plan_metrics,
    collect_rows,
    count_shuffled_rows,
)


@pytest.fixture
def chance():
    return random.Random(0)


def as_sets(groups):
    return {frozenset(group) for group in groups}


@pytest.mark.parametrize(
    ("values", "median"), [([], None), ([9, 1, 1], 1), ([1, 9, 2, 1], 1.5)]
)
def test_exact_medians(spark, values, median):
    assert (
        exact_median(
            make_df(spark, enumerate(values), "n INT, value INT"), "value", "n"
        )
        == median
    )


def test_resolve_chains_finds_terminal_nodes_and_handles_cycles(spark):
    edges = [
        *pairwise(range(70)),
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (104, 69),
    ]
    resolved_df = resolve_chains(make_df(spark, edges, "source INT, target INT"))
    unresolved = [(n, None, None) for n in range(100, 104)]
    assert_same_rows(
        resolved_df, [(n, 69, 69 - n) for n in range(69)] + unresolved + [(104, 69, 1)]
    )


@pytest.mark.parametrize("index", [file_by_length, NGramIndex])
@pytest.mark.parametrize("cutoff", [0.6, 0.75, 0.88, 1.0])
def test_find_closest_key_matches_brute_force(spark, chance, cutoff, index):
    def generate_words(n):
        return list(
            {
                "".join(chance.choices("aab!é", k=chance.randint(0, 10)))
                for _ in range(n)
            }
        )

    keys = generate_words(60)
    texts = generate_words(500)
    key_index = index(make_df(spark, zip(keys), "name STRING"), "name", cutoff)
    matches_df = find_closest_key(
        make_df(spark, zip(texts), "text STRING"), "text", key_index, cutoff
    )
    assert_same_rows(
        matches_df.select("text", "closest.*"),
        [(t, *nearest(t, keys, cutoff)) for t in texts],
    )


def test_ngram_index_prunes_candidate_pairs_for_large_catalog(spark, chance):
    syllables = [
        consonant + vowel for consonant in "bcdfglmnprstvz" for vowel in "aeiou"
    ]
    words = [
        "".join(chance.choices(syllables, k=chance.randint(2, 4))) for _ in range(3000)
    ]
    keys = list(
        {" ".join(chance.sample(words, chance.randint(2, 3))) for _ in range(101_000)}
    )
    typos = {f"{key[:5]}x{key[6:]}": key for key in keys[:300]}
    catalog_df = make_df(spark, zip(keys), "name STRING")
    texts_df = make_df(spark, zip(typos), "text STRING")
    assert len(keys) >= 100_000

    candidates_df = NGramIndex(catalog_df, "name", 0.88).candidates(texts_df, "text")
    max_join_rows = max(plan_metrics(candidates_df, "Join", "numOutputRows"))
    length_counts = Counter(map(len, keys)).items()
    n_length_pairs = sum(
        n
        for t in typos
        for k, n in length_counts
        if min(k, len(t)) >= 0.44 * (k + len(t))
    )
    assert not set(typos.items()) - set(candidate_pairs := collect_rows(candidates_df))
    assert (
        len(candidate_pairs) < n_length_pairs / 50,
        max_join_rows < n_length_pairs / 4,
    ) == (True, True)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "20000", "1000000"])
def test_key_set_returns_matching_rows_with_limited_shuffle(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(200_000).selectExpr("nullif(id, 1) AS id", "STRING(id % 7) AS tag")
    matches_df = KeySet(df.where("id % 100 = 0 OR id IS NULL")).matching(df)
    assert_same_rows(matches_df, [(n, str(n % 7)) for n in range(0, 200_000, 100)])
    assert broadcast_bytes == "-1" or count_shuffled_rows(matches_df) < 5000


def test_single_edit_edges_match_brute_force_connected_components(spark, chance):
    words = sorted(
        {"".join(chance.choices("ab😀\0", k=chance.randint(4, 8))) for _ in range(400)}
    )
    edges = collect_rows(
        single_edit_edges(make_df(spark, enumerate(words), "node BIGINT, word STRING"))
    )
    assert all(one_edit_apart(words[a], words[b]) for a, b in edges)
    nodes = range(len(words))
    all_edges = [
        (a, b) for a, b in combinations(nodes, 2) if one_edit_apart(words[a], words[b])
    ]
    assert as_sets(clusters(nodes, edges)) == as_sets(clusters(nodes, all_edges))


def test_lookup_uses_broadcast_within_limit_and_skew_join_otherwise(spark, configure):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    assert "BroadcastHashJoin" in final_plan(df.join(prepare_lookup(counts_df), "key"))

    configure(BROADCAST_BYTES_CONF, "1000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    plan = final_plan(df.join(prepare_lookup(counts_df), "key"))
    assert "skew=true" in plan and "Broadcast" not in plan
