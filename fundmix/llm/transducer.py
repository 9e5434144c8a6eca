"""A lexicon mapping words to token ids, stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes a byte and emits the ids common to all words reachable through it. Emitting ids as early as
possible lets words with a common suffix share states. The arcs are stored in one memory-mapped Arrow file and
searched in place, so all workers on a machine share a single copy.
"""

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from fundmix.llm.ragged import to_list_array
from fundmix.llm.words import raw_bytes

# End-of-word sentinel. This byte never occurs in valid UTF-8.
_WORD_END = 0xFF

_ARCS_SCHEMA = pa.schema(
    {"state_and_byte": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)


def compile_lexicon(words: Sequence[str], token_ids: Sequence[Sequence[int]]) -> bytes:
    """Build a transducer mapping distinct ``words`` to their token ids and serialize it as an Arrow IPC file."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int
    ) -> tuple[int, tuple]:
        """Return the state for the entries' common ``depth``-byte prefix and the ids to emit before entering it."""
        if depth and depth == len(entries[0][0]):
            return 0, entries[0][1]
        by_byte = groupby(entries, lambda entry: entry[0][depth])
        branches = [
            (byte, *build_state(list(group), depth + 1)) for byte, group in by_byte
        ]
        output_prefix = commonprefix([ids for _, _, ids in branches]) if depth else ()
        arcs = tuple(
            [
                (byte, target, ids[len(output_prefix) :])
                for byte, target, ids in branches
            ]
        )
        return states.setdefault(arcs, len(states)), output_prefix

    build_state(
        sorted(
            (word.encode() + bytes([_WORD_END]), tuple(ids))
            for word, ids in zip(words, token_ids)
        ),
        0,
    )
    arcs = [
        (state << 8 | byte, target, ids)
        for state, outgoing in enumerate(states)
        for byte, target, ids in outgoing
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARCS_SCHEMA) as writer:
        writer.write(
            pa.RecordBatch.from_struct_array(pa.array(arcs, pa.struct(_ARCS_SCHEMA)))
        )
    return sink.getvalue().to_pybytes()


class Transducer:
    """A memory-mapped compiled lexicon. The arcs are sorted, and the last state is the start state."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.keys = arcs["state_and_byte"].to_numpy()
        self.targets = arcs["target"].to_numpy()
        self.outputs = arcs["output"]

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or an empty list if unknown. Vectorized across words, one byte per step."""
        data, bounds = raw_bytes(words)
        data = np.insert(data, bounds[1:], _WORD_END)
        word_idx = np.arange(len(words) if len(self.keys) else 0)
        position = bounds[word_idx] + word_idx
        state = np.repeat(self.keys[-1:] >> 8, len(word_idx))
        is_known = np.zeros(len(words), bool)
        path = [np.zeros((2, 0), np.int64)]
        while len(word_idx):
            lookup_keys = state << 8 | data[position]
            arc_idx = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arc_idx] == lookup_keys
            word_idx = word_idx[has_arc]
            position = position[has_arc]
            arc_idx = arc_idx[has_arc]
            path.append(np.stack([word_idx, arc_idx]))
            has_more = data[position] != _WORD_END
            is_known[word_idx[~has_more]] = True
            word_idx = word_idx[has_more]
            position = position[has_more] + 1
            state = self.targets[arc_idx[has_more]]
        steps = np.hstack(path)
        steps = steps[:, is_known[steps[0]]]
        word_idx, arc_idx = steps[:, np.argsort(steps[0], kind="stable")]
        emitted = self.outputs.take(arc_idx)
        return to_list_array(
            np.repeat(word_idx, emitted.value_lengths().to_numpy()),
            emitted.flatten(),
            len(words),
        )
