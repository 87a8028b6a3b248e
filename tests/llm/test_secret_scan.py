"""Tests for known secret patterns against Python regexes, and for token randomness detection.

All credentials in this file are fake.
"""

import random
import re

import numpy as np
import pytest

from scoopflow.llm import queries, randomness
from scoopflow.llm.secret_scan import mask_secrets, scan_secrets
from tests.llm import corpus, plain
from tests.support import assert_same_rows, final_plan, make_df, collect_rows

FRAGMENTS = (
    *("password", "Token", "SECRET", "api_key", "apiKey", "ſecret", "AKIA", "akia"),
    *("=", "=", ":", " ", " ", '"', "'", "\n", "😀", "é", "\ufeff", "."),
    *("abcdef01", "0" * 15, "EXAMPLE2", "x"),
)
ALPHABETS = randomness.ENCODINGS | randomness.LETTER_ENCODINGS
NOT_SECRETS = (
    "internationalisation",
    "Donaudampfschifffahrtsgesellschaft",
    "4000000000000002",
    "getElementsByTagNameNS",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_CONNECTION_TIMEOUT_30",
    "state-of-the-art-results-2024",
    "docs/library/collections/index",
    "123e4567-e89b-12d3-a456-426614174000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "x1" * 40,
    "-" * 60,
)


def random_fragment_texts() -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(300)]


def random_tokens(encoding: str, length: int, n: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(n)]


def detect_secrets(spark, texts: list[str]) -> list[list[str]]:
    spans = dict(collect_rows(scan_secrets(corpus.table(spark, enumerate(texts)))))
    return [
        [text[s["start"] : s["stop"]] for s in spans[n]] for n, text in enumerate(texts)
    ]


def test_detects_known_patterns_and_their_offsets(spark, tmp_path):
    dense_text = "😀 token=abcdefgh " * 3000
    rows = [
        *enumerate([*random_fragment_texts(), "token=secret: abcdefghij", dense_text])
    ]
    rows += corpus.edge_case_documents()
    result = queries.secret_spans(
        spark, corpus.write_data_folder(tmp_path, documents=rows)
    )
    assert result.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    actual = {row[0]: row[1:] for row in collect_rows(result)}
    totals = np.zeros(3)
    for doc_id, text in rows:
        spans = plain.find_known_secrets(text)
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[doc_id][:4] == (*counts, plain.digest(",".join(expected_spans)))
        assert [
            s for s in actual[doc_id][4].split(",") if s and "random" not in s
        ] == expected_spans
        totals += counts
    assert totals.min() > 3


def test_assignment_span_includes_name_but_only_value_is_masked(spark, tmp_path):
    rows = [(1, f'😀 Token = "{"0a" * 16}" password=short')]
    result = queries.secret_spans(
        spark, corpus.write_data_folder(tmp_path, documents=rows)
    )
    expected_spans = "assign:2:43,hex:11:43"
    assert collect_rows(result) == [
        (1, 1, 0, 1, plain.digest(expected_spans), expected_spans)
    ]
    masked = mask_secrets(corpus.table(spark, rows), "#")
    assert masked.first().text == '😀 Token = "#" password=short'


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_random_token_scores_have_zero_mean_and_unit_variance(spark, encoding):
    scorers = (
        randomness.uniformity_score,
        randomness.runs_score,
        randomness.serial_score,
    )
    tokens = make_df(spark, zip(random_tokens(encoding, 400, 600)), "token STRING")
    with_encoding = tokens.selectExpr(
        "token", f"{randomness.infer_encoding('token')} AS encoding"
    )
    names, *scores = zip(
        *collect_rows(
            with_encoding.selectExpr(
                "encoding.name", *(scorer("token", "encoding") for scorer in scorers)
            )
        )
    )
    assert set(names) == {encoding}
    assert np.mean(scores, axis=1) == pytest.approx([0] * 3, abs=0.15)
    assert np.std(scores, axis=1) == pytest.approx([1] * 3, abs=0.15)


def test_detects_keys_in_every_encoding_and_ignores_non_secrets(spark):
    keys = [
        key
        for encoding in randomness.ENCODINGS
        for key in random_tokens(encoding, 30, 50)
    ]
    detected = detect_secrets(
        spark, [f"né {token}." for token in [*keys, *NOT_SECRETS]]
    )
    hits = np.array([spans == [key] for key, spans in zip(keys, detected)])
    assert hits.reshape(-1, 50).mean(axis=1).min() >= 0.9
    assert detected[len(keys) :] == [[]] * len(NOT_SECRETS)


@pytest.mark.parametrize(
    ("template", "encoding", "length"),
    [
        ("{}", "mixed", 256),
        ("{}", "base58", 2000),
        ("{}", "small", 40),
        ("{}", "capital", 40),
        ("demo_key_{}", "upper_hex", 32),
        ("https://example.org/hooks/services/{}", "base62", 32),
    ],
)
def test_detects_long_alphabetic_and_embedded_keys(spark, template, encoding, length):
    keys = random_tokens(encoding, length, 100)
    detected = detect_secrets(
        spark, [f"see {template.format(key)} now" for key in keys]
    )
    assert (
        sum(len(spans) == 1 and key in spans[0] for key, spans in zip(keys, detected))
        >= 90
    )


def test_random_token_spans_match_python_reference(spark):
    def score_token(token: str) -> tuple[bool, float] | None:
        matching_encodings = [
            name for name, alphabet in ALPHABETS.items() if set(token) <= set(alphabet)
        ]
        if re.fullmatch("[A-Z][a-z]+|[0-9]+", token):
            return None
        alphabet = min(map(ALPHABETS.get, matching_encodings), key=len)
        if alphabet.isalpha():
            excess = randomness.LETTER_EXCESS * (len(token) - randomness.WORD_LENGTH)
            return True, plain.language_p_value(
                token, alphabet, randomness.LETTER_CLASSES, excess
            )
        excess = randomness.LANGUAGE_EXCESS * len(token)
        return False, plain.language_p_value(
            token, alphabet, randomness.SYMBOL_CLASSES, excess
        )

    def find_significant_tokens(tokens: list[str]) -> list[str]:
        parts = [
            [p for p in re.findall("[A-Za-z0-9]{16,}", t) if p != t] for t in tokens
        ]
        scores = list(filter(None, map(score_token, sum(parts, tokens))))
        significant = set()
        for is_alphabetic in (False, True):
            ranked = sorted(score for score in scores if score[0] == is_alphabetic)
            for rank, (_, p_value) in enumerate(ranked, 1):
                significant.update(
                    ranked[:rank] if p_value <= 0.05 * rank / len(ranked) else ()
                )
        candidates = (
            [token] if score_token(token) in significant else subtokens
            for token, subtokens in zip(tokens, parts)
        )
        return [
            token
            for group in candidates
            for token in group
            if score_token(token) in significant
        ]

    rng = random.Random(0)
    encodings = set(ALPHABETS) - {"hex"}
    keys = [
        key
        for name in sorted(encodings)
        for n in (16, 22, 45)
        for key in random_tokens(name, n, 5)
    ]
    tokens = [
        *keys,
        *(f"some_prefix_{key}" for key in keys if key.isalnum()),
        *NOT_SECRETS * 9,
    ]
    token_lists = [rng.sample(tokens, rng.randint(1, 8)) for _ in range(150)]
    assert detect_secrets(spark, list(map(" ".join, token_lists))) == list(
        map(find_significant_tokens, token_lists)
    )


def test_only_long_tokens_are_significant_among_many_candidates(spark):
    short_keys = random_tokens("base62", 18, 40)
    long_keys = random_tokens("base62", 64, 40)
    noise = " ".join(NOT_SECRETS * 30)
    detected = detect_secrets(
        spark, short_keys + [f"{noise} {key}" for key in short_keys + long_keys]
    )
    short_isolated, short_with_noise, long_with_noise = np.reshape(
        list(map(len, detected)), (3, -1)
    )
    assert (
        short_isolated.mean() > 0.6
        and short_with_noise.mean() < 0.1
        and long_with_noise.mean() > 0.9
    )


def test_masking_replaces_exactly_the_spans(spark):
    texts = [
        *random_fragment_texts(),
        *corpus.EDGE_CASE_TEXTS,
        f"key {random_tokens('base64', 48, 1)[0]}",
    ]
    docs = corpus.table(spark, [*enumerate(texts), *[(None, "a token=12345678")] * 2])
    spans, expected = dict(collect_rows(scan_secrets(docs))), [(None, "a token=#")] * 2
    for n, text in enumerate(texts):
        masked_positions = {
            pos for span in spans[n] for pos in range(span["start"], span["stop"])
        }
        output_chars = (
            "#" * (pos - 1 not in masked_positions) if pos in masked_positions else char
            for pos, char in enumerate(text or "")
        )
        expected.append((n, text and "".join(output_chars)))
    assert expected[-1][1] == "key #"
    assert_same_rows(corpus.unchanged(mask_secrets(docs, "#"), docs), expected)


def test_scan_plan_has_no_python_udfs_or_shuffles(spark):
    plan = final_plan(
        scan_secrets(spark.range(9).selectExpr("id AS doc_id", "hex(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
