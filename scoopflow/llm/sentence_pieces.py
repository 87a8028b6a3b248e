"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) model.

Characters are merged into pieces using a priority queue of adjacent pairs, ordered by score. Pieces
never cross word boundaries, so each task encodes a distinct word once and caches the result.

The sentencepiece library handles normalisation and decoding, and validates the output: the job
fails unless every merged word, and the first full text of every batch, matches the library's ids.
"""

from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scoopflow.llm.batches import map_batches, map_text_batches
from scoopflow.llm.pair_agenda import BpeMerger
from scoopflow.llm.word_cache import TOKEN_IDS_TYPE, WordCache, append_eos_id

SPACE_MARKER = "▁"

# Appending these protobuf fields to a serialised model disables its normaliser and leading space.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


class SentencePieceModel:
    """A ``*.model`` file with byte fallback, loaded on the driver and serialised with the tasks."""

    def __init__(self, model_file: str):
        self._proto = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        piece_ids = {processor.id_to_piece(i): i for i in regular_ids}
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if processor.unk_id() in byte_ids or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in piece_ids
        ):
            raise ValueError(
                f"{model_file} lacks byte fallback or has pieces that span words"
            )
        scores = {piece: processor.get_score(i) for piece, i in piece_ids.items()}
        self.agenda = BpeMerger(piece_ids, scores, byte_ids)

    def encode(self, text: Column | str, add_end: bool = False) -> Column:
        """Encode a full text as token ids, optionally appending EOS. Null is treated as empty."""
        return map_text_batches(
            partial(self.encode_texts, add_end=add_end), text, "ARRAY<INT>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Control ids and null arrays decode to the empty string."""
        non_null_ids = F.array_compact(F.coalesce(ids, F.array()))
        return map_batches(self.decode_lists, non_null_ids, "STRING")

    def encode_texts(self, texts: pa.Array, add_end: bool = False) -> pa.ListArray:
        """Encode one Arrow batch of non-null texts. See ``encode``."""
        raw_texts = texts.to_pylist()
        words = _split_words(
            [self._library.normalize(text).encode() for text in raw_texts]
        )
        ids = self._cache.ids_of(words)
        _verify_encoding(raw_texts[:1], ids[:1], self._library)
        return append_eos_id(ids, self._library.eos_id()) if add_end else ids

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode one Arrow batch of token id lists without nulls. See ``decode``."""
        texts = [
            self._library.decode(ids.values.to_numpy().tolist()) or ""
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    @cached_property
    def _cache(self) -> WordCache:
        identity_processor = SentencePieceProcessor(
            model_proto=self._proto + _IDENTITY_NORMALIZER_SPEC
        )

        def encode_words(words: list[str]) -> pa.ListArray:
            ids = self.agenda.merge_all(words)
            _verify_encoding(words, ids, identity_processor)
            return ids

        return WordCache(encode_words, words_per_call=8192)


def encode_documents(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id`` and the EOS-terminated token ``ids`` for every document.

    A null or empty text yields only the EOS id. Rows are encoded independently, so null or
    duplicate document ids are allowed. Other columns are ignored. Empty input gives empty output.
    """
    return docs.select("doc_id", model.encode("text", add_end=True).alias("ids"))


def decode_documents(encoded_docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for every document.

    A null array decodes to the empty string, and null elements are skipped.
    """
    return encoded_docs.select("doc_id", "ids", model.decode("ids").alias("text"))


def round_trip_documents(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using half as many Python workers."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode_texts(texts, add_end=True)
        return pa.StructArray.from_arrays(
            [ids, model.decode_lists(ids)], ["ids", "text"]
        )

    result_col = map_text_batches(
        encode_and_decode, "text", "ids ARRAY<INT>, text STRING"
    )
    return docs.select("doc_id", result_col.alias("both")).select("doc_id", "both.*")


def _split_words(texts: list[bytes]) -> pa.ListArray:
    """Split normalised texts before every run of space markers, without copying the words."""
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    data, (first, second, third) = (
        np.frombuffer(joined, np.uint8),
        SPACE_MARKER.encode(),
    )
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
    ] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _verify_encoding(
    texts: list[str], ids: pa.ListArray, processor: SentencePieceProcessor
) -> None:
    expected = pa.array(processor.encode(texts, num_threads=1), TOKEN_IDS_TYPE)
    if not ids.equals(expected):
        text = next(
            text
            for text, actual, reference in zip(texts, ids, expected)
            if actual != reference
        )
        raise ValueError(
            f"sentencepiece encodes {text[:80]!r} differently; is it a BPE model?"
        )
