"""Word-level tokenization cache, so that a task encodes each distinct word only once."""

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The cache is cleared once its words and token ids exceed this size.
CACHE_BYTES = 32 * 2**20


class WordCache:
    """Caches the results of ``encode``, which maps words to lists of token ids."""

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], words_per_call: int
    ):
        self._encode = encode
        self._words_per_call = words_per_call
        self._forget()

    def ids_of(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words, preserving word order."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        dict_array = texts.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._learn(dict_array.dictionary)
        ids_per_word = self._ids.take(cache_indices[dict_array.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(texts.offsets), ids_per_word.values
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode the cache misses among distinct ``words`` and return every word's cache index."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        batches = batched(
            uncached_words.to_numpy(zero_copy_only=False), self._words_per_call
        )
        encoded = [self._encode(list(batch)) for batch in batches]
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], TOKEN_IDS_TYPE)


def append_eos_id(sequences: pa.ListArray, eos_id: int) -> pa.ListArray:
    """Append ``eos_id`` to each sequence of token ids."""
    offsets = sequences.offsets.to_numpy()
    ids = np.insert(sequences.values.to_numpy(), offsets[1:], eos_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), ids
    )
