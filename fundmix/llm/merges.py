"""Exact byte-pair encoding (BPE): repeatedly merge each word's lowest-ranked adjacent pair, leftmost first."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from fundmix.llm.ragged import to_list_array, segment_ids
from fundmix.llm.words import raw_bytes

# Words up to this length use the vectorized merge. It is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 64


def byte_symbols() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class MergeTable:
    """BPE merge table for a byte-level vocabulary in which a word's last symbol ends in ``end_of_word_suffix``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ):
        self.inner_ids = np.array([vocabulary[symbol] for symbol in byte_symbols()])
        self.last_ids = np.array(
            [vocabulary[symbol + end_of_word_suffix] for symbol in byte_symbols()]
        )
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self.results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, bounds = raw_bytes(words)
        ids = self.inner_ids[data]
        word_ids = segment_ids(bounds)
        ids[bounds[1:] - 1] = self.last_ids[data[bounds[1:] - 1]]
        is_short = np.diff(bounds) <= SHORT_WORD_BYTES
        encoded = self._in_step(word_ids[is_short[word_ids]], ids[is_short[word_ids]])
        for word_id in np.flatnonzero(~is_short):
            merged = self._by_heap(ids[bounds[word_id] : bounds[word_id + 1]].tolist())
            encoded.append((np.full(len(merged), word_id), merged))
        word_ids, ids = (np.concatenate(parts) for parts in zip(*encoded))
        order = np.argsort(word_ids, kind="stable")
        return to_list_array(word_ids[order], ids[order].astype(np.int32), len(words))

    def _in_step(self, word_ids: np.ndarray, ids: np.ndarray) -> list[tuple]:
        """Apply one merge per word in each vectorized pass, emitting words once they are fully merged."""
        encoded = [(word_ids[:0], ids[:0])]
        no_merge_rank = len(self.pairs)
        while len(ids):
            ranks = np.append(self.pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks[starts - 1] = -1
            ranks[ranks < 0] = no_merge_rank
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts), 2**32
            )
            can_merge = min_ranks < no_merge_rank
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            encoded.append((word_ids[~is_active], ids[~is_active]))
            ids[positions[can_merge]] = self.results[min_ranks[can_merge]]
            is_active[positions[can_merge] + 1] = False
            word_ids = word_ids[is_active]
            ids = ids[is_active]
        return encoded

    def _by_heap(self, ids: list[int]) -> list[int]:
        """Merge one word using a min-heap and a linked list. An id of -1 marks both the end and removed symbols."""
        ids.append(-1)
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (pair := ids[pos] << 32 | ids[next_pos[pos]]) in self.pairs:
                heapq.heappush(
                    heap, (self.pairs.get_loc(pair), pos, ids[pos], ids[next_pos[pos]])
                )

        for pos in range(len(ids) - 1):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if (ids[pos], ids[next_pos[pos]]) == (left, right):
                ids[pos], ids[next_pos[pos]] = int(self.results[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in ids if token >= 0]
