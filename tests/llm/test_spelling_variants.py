"""Tests for the trie search against an all-pairs comparison. All misspellings are intentional."""

import random
import re
from itertools import combinations, permutations

import numpy as np
import pytest

from scoopflow.llm import spelling_variants
from scoopflow.llm.count_trie import CountTrie
from scoopflow.llm.spelling_variants import (
    group_spelling_variants,
    find_one_edit_pairs,
    normalize_spellings,
    extract_word_occurrences,
)
from tests.llm import corpus, plain
from tests.support import assert_same_rows, make_df, collect_rows


def words_table(spark, words):
    return make_df(spark, zip(words), "word STRING, n STRING, leaf STRING").repartition(
        3
    )


def test_trie_search_finds_exactly_the_leaves_within_edit_budget():
    leaves = np.unique(
        np.random.default_rng(0).integers(0, 3, (300, 6), np.uint8), axis=0
    )
    frontiers = [
        frontier for frontier in CountTrie(leaves).search(leaves) if frontier.at_leaves
    ]
    actual = sorted(
        pair
        for frontier in frontiers
        for pair in zip(frontier.searches, frontier.places)
    )
    deltas = leaves[None].astype(int) - leaves[:, None]
    within_budget = (deltas.clip(min=0).sum(axis=2) <= 1) & (
        deltas.clip(max=0).sum(axis=2) >= -1
    )
    assert actual == list(zip(*np.nonzero(np.triu(within_budget))))


@pytest.mark.parametrize("leaf_words", [4, 1000])
def test_one_edit_pairs_match_brute_force_for_any_trie_partitioning(
    spark, monkeypatch, leaf_words
):
    monkeypatch.setattr(spelling_variants, "RANGE_LEAVES", 25)
    monkeypatch.setattr(spelling_variants, "TASK_SEARCHES", 40)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", leaf_words)
    rng, long_word = random.Random(0), "ab" * 300
    words = {"".join(rng.choices("abcAé😀", k=rng.randint(0, 6))) for _ in range(900)}
    words |= {
        *map("".join, permutations("abcde")),
        long_word,
        f"{long_word}a",
        f"c{long_word[1:]}",
        long_word[::-1],
    }
    actual = [
        tuple(sorted(pair))
        for pair in collect_rows(find_one_edit_pairs(words_table(spark, words)))
    ]
    assert_same_rows(
        actual,
        [p for p in combinations(sorted(words), 2) if plain.is_one_edit_apart(*p)],
    )


def test_grouping_requires_dominance_breaks_ties_and_resolves_roots(spark):
    counts = {"colour": 625, "colours": 125, "colourz": 25, "kolourz": 5, "kolours": 4}
    counts |= {
        "tiebxx": 5,
        "tieéxx": 30,
        "tiezxx": 30,
        "almost": 24,
        "almoss": 5,
        "short": 99,
    }
    counts |= {"lonely": 5, "x" * 20_000: 25, "x" * 20_001: 5, None: 9, "": 9}
    words = [word for word, n in counts.items() for _ in range(n)]
    expected = plain.spelling_groups(words)
    assert ("kolourz", "colourz", "colour", 5, 1, 25) in expected
    assert_same_rows(group_spelling_variants(words_table(spark, words)), expected)


def test_extracts_words_from_edge_case_documents(spark):
    rows = [*[(1, "Éa×b, DON'T ĉu")] * 2, (None, "x1Y"), (2, None), (3, "")]
    expected = [(1, word) for word in ("Éa×b", "don", "t", "u")] * 2 + [
        (None, "x"),
        (None, "y"),
    ]
    assert_same_rows(extract_word_occurrences(corpus.table(spark, rows)), expected)


def test_normalization_replaces_only_variants(spark):
    roots = {
        "colur": "colour",
        "Élann": "Élan",
        "again": "agaín",
        "kalo": "lo",
        "a" * 5000: "b",
    }

    def normalize_match(match: re.Match) -> str:
        word = match[0].encode("latin-1")
        if (root := roots.get(word.lower().decode("latin-1"))) is None:
            return match[0]
        root = root.encode("latin-1")
        n_uppercase = len(root) if word.isupper() else word[:1].isupper()
        return (root[:n_uppercase].upper() + root[n_uppercase:]).decode("latin-1")

    docs = [(1, "colur, Colur! COLUR_cOLUR😀colur2 colurs Élann ÉLANN élann")] * 2
    docs += [
        (1, "colur"),
        (None, " Colur\n"),
        (None, None),
        *corpus.edge_case_documents(),
    ]
    groups = [
        *roots.items(),
        ("colur", "zolur"),
        ("and", "and"),
        ("one", None),
        (None, "x"),
    ]
    docs_df = corpus.table(spark, docs)
    result = normalize_spellings(
        docs_df, make_df(spark, groups, "word STRING, root STRING, place INT")
    )
    expected = [
        (n, text and re.sub("[A-Za-zÀ-ÿ]+", normalize_match, text)) for n, text in docs
    ]
    assert (
        expected[0][1]
        == "colour, Colour! COLOUR_colour😀colour2 colurs Élan ÉLAN élann"
    )
    assert_same_rows(corpus.unchanged(result, docs_df), expected)


@pytest.mark.parametrize("docs", [[], [(1, "colur")]])
def test_empty_groups_leave_documents_unchanged(spark, docs):
    docs_df = corpus.table(spark, docs)
    groups_df = make_df(spark, [], "word STRING, root STRING")
    assert corpus.unchanged(normalize_spellings(docs_df, groups_df), docs_df) == docs


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    assert (
        group_spelling_variants(
            extract_word_occurrences(corpus.table(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(words_table(spark, []), dominance=1)
