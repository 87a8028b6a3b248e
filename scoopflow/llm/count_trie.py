"""A trie that indexes words by their character counts per character bucket.

A single edit increments at most one bucket count and decrements at most one other. A depth-first
search therefore follows a word's own counts, allowing one increment and one decrement on the path.
Each pair of neighbouring leaves is found from the smaller one, so the increment always comes first.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters are bucketed by code point, and each bucket is one level of the trie.
LETTER_GROUPS = 32

# Cap on each count. Clipping only reduces distances between leaves and leaves room to increment.
MAX_LETTERS = 253

# The next allowed deviation from a query's count: an increment first, then a decrement.
_EDIT_BUDGET = (+1, -1)


class SearchResult(NamedTuple):
    """Searches that ended in the same step. ``places`` holds leaf indices or insertion points."""

    searches: np.ndarray
    places: np.ndarray
    at_leaves: bool


class CountTrie:
    """A trie over sorted, distinct count vectors. A node's id is the index of its first leaf."""

    def __init__(self, leaves: np.ndarray):
        self._levels = []
        nodes = np.zeros(len(leaves), np.int64)
        for counts in leaves.T:
            edge_keys = nodes * 256 + counts
            self._levels.append(np.append(edge_keys, 2**62))
            nodes = np.searchsorted(edge_keys, edge_keys)

    def search(self, vectors: np.ndarray) -> Iterator[SearchResult]:
        """Search for all vectors at once, batching queries that used their edit budget alike."""
        columns = vectors.T.copy()
        stack = [(0, 0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64))]
        while stack:
            level, n_edits, query_ids, nodes = stack.pop()
            if level == len(self._levels):
                yield SearchResult(query_ids, nodes, at_leaves=True)
                continue
            edge_keys = self._levels[level]
            query_keys = nodes * 256 + columns[level][query_ids]
            for delta in (0, *_EDIT_BUDGET[n_edits : n_edits + 1]):
                positions = np.searchsorted(edge_keys, query_keys + delta)
                exists = edge_keys[positions] == query_keys + delta
                yield SearchResult(
                    query_ids[~exists], positions[~exists], at_leaves=False
                )
                if exists.any():
                    next_n_edits = n_edits + abs(delta)
                    stack.append(
                        (level + 1, next_n_edits, query_ids[exists], positions[exists])
                    )


class EncodedWords:
    """Words stored as one contiguous array of code points."""

    def __init__(self, words: pa.Array):
        self._letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self._sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._stops = np.cumsum(self._sizes)

    def count_vectors(self) -> np.ndarray:
        """Return a row of ``LETTER_GROUPS`` one-byte bucket counts for each word."""
        row_offsets = np.repeat(
            np.arange(len(self._sizes)) * LETTER_GROUPS, self._sizes
        )
        flat_indices = row_offsets + self._letters % LETTER_GROUPS
        counts = np.bincount(flat_indices, minlength=len(self._sizes) * LETTER_GROUPS)
        return counts.clip(max=MAX_LETTERS).astype(np.uint8).reshape(-1, LETTER_GROUPS)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Test pairs of distinct words for edit distance 1, using common prefixes and suffixes."""
        sizes, stops = self._sizes, self._stops
        min_len = np.minimum(sizes[a], sizes[b])
        max_len = np.maximum(sizes[a], sizes[b])
        prefix_len = self._agreeing(
            stops[a] - sizes[a], stops[b] - sizes[b], +1, min_len
        )
        suffix_len = self._agreeing(
            stops[a] - 1, stops[b] - 1, -1, min_len - prefix_len
        )
        return prefix_len + suffix_len == max_len - 1

    def _agreeing(
        self, a: np.ndarray, b: np.ndarray, step: int, limit: np.ndarray
    ) -> np.ndarray:
        match_lengths = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit)
        n = 0
        while len(active):
            active = active[
                self._letters[a[active] + n * step]
                == self._letters[b[active] + n * step]
            ]
            match_lengths[active] = n = n + 1
            active = active[limit[active] > n]
        return match_lengths


def leaf_names(words: pa.Array) -> pa.Array:
    """Encode each word's count vector as a binary key that sorts in trie order."""
    return pa.array(map(bytes, EncodedWords(words).count_vectors()), pa.binary())


def count_vectors(leaf_keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the binary keys from ``leaf_names`` back into count vectors."""
    return np.frombuffer(b"".join(leaf_keys.to_pylist()), np.uint8).reshape(
        -1, LETTER_GROUPS
    )
