"""Tests for SentencePiece encoding against the sentencepiece library's full-text output."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scoopflow.llm import queries, word_cache
from scoopflow.llm.sentence_pieces import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm import corpus, plain
from tests.support import assert_same_rows, collect_rows

TEXTS = st.text(" ▁\n\r.-=aeinth漢😀", max_size=60) | st.text(max_size=30)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(plain.tokenizer_file(queries.SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=plain.tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )


def test_token_ids_and_decoded_texts_match_library(spark, tmp_path, library):
    rows = [*enumerate(map(corpus.prose, range(40))), *corpus.edge_case_documents()]
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    result = queries.piece_round_trips(
        spark, corpus.write_data_folder(tmp_path, documents=rows)
    )
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    expected = [
        (
            doc_id,
            len(ids),
            plain.digest(" ".join(map(str, ids))),
            plain.digest(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(result, expected)


@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1))
def test_batch_encoding_matches_library(model, library, texts):
    assert model.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(words=st.lists(TEXTS.filter(len), min_size=1))
def test_batch_merge_matches_per_word_merge(model, words):
    assert model.agenda.merge_all(words).to_pylist() == list(
        map(model.agenda.merge_one, words)
    )


def test_encoding_is_correct_after_full_cache_resets(model, library, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 3000)
    for text in map(corpus.prose, range(6)):
        assert model.encode_texts(pa.array([text])).to_pylist() == [
            library.encode(text)
        ]


def test_round_trip_preserves_text_with_null_and_duplicate_doc_ids(spark, model):
    rows = [(1, "  two\tspaces 😀\n"), (1, "  two\tspaces 😀\n"), (None, "x"), (2, "")]
    encoded = encode_documents(corpus.table(spark, rows), model)
    assert_same_rows(decode_documents(encoded, model).drop("ids"), rows)
    null_ids_df = spark.sql("SELECT 1 AS doc_id, CAST(NULL AS ARRAY<INT>) AS ids")
    assert collect_rows(decode_documents(null_ids_df, model)) == [(1, None, "")]


def test_raises_on_mismatch_with_library(monkeypatch):
    faulty_model = SentencePieceModel(plain.tokenizer_file(queries.SENTENCEPIECE_MODEL))
    monkeypatch.setattr(faulty_model.agenda, "merge_one", lambda word: [5])
    with pytest.raises(ValueError, match="differently"):
        faulty_model.encode_texts(pa.array(["", "word" * 20]))


def test_decoding_skips_null_token_ids(spark, model, library):
    ids = library.encode("two words")
    df = spark.createDataFrame(
        [(1, [None, *ids]), (2, [None])], "doc_id INT, ids ARRAY<INT>"
    )
    assert_same_rows(
        decode_documents(df, model).drop("ids"), [(1, "two words"), (2, "")]
    )
