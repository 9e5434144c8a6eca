"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from fundmix.llm.ragged import lengths_to_bounds, segment_ids

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def code_points_between(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the code points between pairs of byte offsets into UTF-8 data."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return (
        ends
        - starts
        - (
            np.searchsorted(continuations, ends)
            - np.searchsorted(continuations, starts)
        )
    )


class Words:
    """A batch of texts split into non-empty words on the ASCII ``separators``.

    ``all`` holds the words in order; those of text ``i`` run from ``bounds[i]`` to ``bounds[i + 1]``. ``starts``,
    ``ends`` and ``text_bounds`` are byte offsets into ``data``. Values that depend only on a word's spelling
    are computed once per ``vocabulary`` entry and mapped back to the words through ``ids``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_bounds = raw_bytes(texts)
        table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(table) + b"\0", bool
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        buffers = lengths_to_bounds(
            self.ends - self.starts
        ), self.data.tobytes().translate(None, separators)
        self.all = pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.all.dictionary_encode()

    @cached_property
    def vocabulary(self) -> pa.StringArray:
        return self._encoded.dictionary.cast(pa.string())

    @cached_property
    def ids(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return segment_ids(self.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)
