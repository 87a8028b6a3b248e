"""Byte-pair encoding (BPE): merge characters into vocabulary pieces, highest-scoring pair first.

Each word has a priority queue of the adjacent symbol pairs that form a piece, ordered by the
piece's score and then by position. The top pair is merged and the two new neighbouring pairs are
enqueued, until the queue is empty. Long words use a heap. The queues of short words share a single
array, so each merge step is vectorised across thousands of words.
"""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa

from scoopflow.llm.word_cache import TOKEN_IDS_TYPE

MAX_SHORT_WORD_LENGTH = 32

_NO_SYMBOL = -1
_NO_RANK = 2**30


class BpeMerger:
    """Applies BPE merges from piece ids and scores, with byte fallback for unknown characters."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ):
        self._ids, self._byte_ids = ids, byte_ids
        score_to_rank = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        self._ranks = {piece: score_to_rank[score] for piece, score in scores.items()}

        merge_rules = [
            (
                ids[piece[:split]] << 32 | ids[piece[split:]],
                self._ranks[piece],
                ids[piece],
            )
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        pairs, ranks, merged_ids = np.array(merge_rules).T
        # get_indexer returns -1 for a pair with no merge rule, which selects the trailing _NO_RANK.
        self._pairs = pd.Index(pairs)
        self._pair_ranks = np.append(ranks, _NO_RANK)
        self._pair_results = merged_ids

        # Characters that map to exactly one initial symbol: single-character pieces, and ASCII
        # characters that never merge.
        unmergeable_ascii = set(map(chr, range(128))).difference(*ids)
        char_to_id = {char: byte_ids[ord(char)] for char in unmergeable_ascii}
        char_to_id |= {piece: ids[piece] for piece in ids if len(piece) == 1}
        self._letters = frozenset(char_to_id)
        self._symbol_of = np.zeros(ord(max(char_to_id)) + 1, np.int64)
        self._symbol_of[list(map(ord, char_to_id))] = list(char_to_id.values())

    def merge_all(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        is_short = np.array(
            [
                len(w) <= MAX_SHORT_WORD_LENGTH and self._letters.issuperset(w)
                for w in words
            ]
        )
        parts = [
            pa.array(map(self.merge_one, compress(words, ~is_short)), TOKEN_IDS_TYPE),
            self._merge_together(list(compress(words, is_short))),
        ]
        return pa.concat_arrays(parts).take(is_short.argsort(kind="stable").argsort())

    def merge_one(self, word: str) -> list[int]:
        """Return the token ids of an arbitrary word, in near-linear time in its length."""
        get_rank, length = self._ranks.get, len(word)
        ends = list(range(1, length + 2))
        starts = list(range(-1, length))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(length - 1)
            if (rank := get_rank(word[left : left + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, middle, right = heappop(heap)
            if ends[left] != middle or ends[middle] != right:
                continue
            ends[left], ends[middle], starts[right] = right, 0, left
            prev_start, next_end = starts[left], ends[right]
            if left > 0 and (rank := get_rank(word[prev_start:right])) is not None:
                heappush(heap, (rank, prev_start, left, right))
            if right < length and (rank := get_rank(word[left:next_end])) is not None:
                heappush(heap, (rank, left, right, next_end))

        ids, start = [], 0
        while start < length:
            symbol, start = word[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _merge_together(self, words: Sequence[str]) -> pa.ListArray:
        bounds = np.cumsum([0, *map(len, words)])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        sentinel = bounds[-1]
        # Symbols form a doubly linked list. Links at word boundaries point to the sentinel.
        symbols = np.append(self._symbol_of[code_points], _NO_SYMBOL)
        prev_pos = np.arange(-1, sentinel)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos[bounds], next_pos[bounds - 1] = sentinel, sentinel
        queue, rule_ids = np.zeros((2, sentinel + 1), np.int64)

        pending = np.arange(sentinel + 1)
        while len(pending):
            pairs = symbols[pending] << 32 | symbols[next_pos[pending]]
            rule_ids[pending] = self._pairs.get_indexer(pairs)
            queue[pending] = self._pair_ranks[rule_ids[pending]] << 32 | pending
            top_entries = np.minimum.reduceat(queue, bounds)
            lefts = top_entries[top_entries >> 32 < _NO_RANK] & 0xFFFFFFFF
            rights = next_pos[lefts]
            symbols[lefts], symbols[rights] = (
                self._pair_results[rule_ids[lefts]],
                _NO_SYMBOL,
            )
            next_pos[lefts], prev_pos[next_pos[rights]] = next_pos[rights], lefts
            queue[rights] = _NO_RANK << 32
            pending = np.append(lefts, prev_pos[lefts])

        remaining = np.flatnonzero(symbols != _NO_SYMBOL)
        offsets = np.searchsorted(remaining, bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, symbols[remaining].astype(np.int32))
