"""Encode text with a ``tokenizers`` JSON file into the binary token ids that training jobs read."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from scoopflow.llm.batches import map_text_batches, to_utf8_bytes
from scoopflow.llm.word_cache import TOKEN_IDS_TYPE, WordCache, append_eos_id

ID_BYTES = 4

# Separates words when many are encoded in one call. It rarely occurs in real text.
_WORD_DELIMITER = "\x07"


class TokenizerModel:
    """A tokenizer and its EOS id. The file is loaded on the driver and serialised with the tasks."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text("utf-8")
        self.end_id = end_id

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as EOS-terminated token ids, packed as little-endian uint32 values."""
        return map_text_batches(self.encode_texts, text, "BINARY")

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode one Arrow batch of non-null texts. See ``encode``."""
        if self._reads_words:
            ids = self._cache.ids_of(_split_normalized_words(texts))
        else:
            ids = pa.array(map(self._ids, texts.to_pylist()), TOKEN_IDS_TYPE)
        ids_with_eos = append_eos_id(ids, self.end_id)
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids_with_eos]
        return pa.array(packed, pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _reads_words(self) -> bool:
        """Whether encoding ``_split_normalized_words`` one at a time gives the full text's ids."""
        sample_text = f" One WORD,\tthen\n\n It's  2 {_WORD_DELIMITER} more... A.b "
        words = _split_normalized_words(pa.array([sample_text])).flatten().to_pylist()
        per_word_ids = [token_id for word in words for token_id in self._ids(word)]
        return (
            self._ids(sample_text) == per_word_ids
            and len(self._ids(_WORD_DELIMITER)) == 1
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, words_per_call=256)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = np.array(
            self._ids(f" {_WORD_DELIMITER} ".join(["", *words, ""])), np.int32
        )
        delimiter_indices = np.flatnonzero(ids == ids[0]).astype(np.int32)
        if len(delimiter_indices) != len(words) + 1:
            return pa.array(map(self._ids, words), TOKEN_IDS_TYPE)
        offsets = delimiter_indices - np.arange(len(delimiter_indices), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, delimiter_indices))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_normalized_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, lower-casing initials and separating trailing periods and commas.

    For a tokenizer that ignores both differences, this gives a third fewer distinct words. Only
    positions between ASCII characters are modified, where Unicode normalisation has no effect.
    """
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(bytearray().join(encoded), np.uint8)
    offsets = np.cumsum([0, *map(len, encoded)])
    is_letter = (data | 0x20) - ord("a") < 26
    data[
        np.flatnonzero((data[:-2] <= ord(" ")) & is_letter[1:-1] & is_letter[2:]) + 1
    ] |= 0x20
    punct_indices = (
        np.flatnonzero(
            is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    offsets = (offsets + np.searchsorted(punct_indices, offsets)).astype(np.int32)
    buffers = map(pa.py_buffer, (offsets, np.insert(data, punct_indices, ord(" "))))
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), *buffers))
