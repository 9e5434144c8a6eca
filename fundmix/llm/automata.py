"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns use the regular subset of Python's syntax: literals, character classes, groups, alternation, greedy
quantifiers and ``(?i:...)``. ``SENTINEL_BYTE`` never occurs in UTF-8 and matches nothing, so it separates texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

SENTINEL_BYTE = 0xFF

_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``."""

    transitions: np.ndarray
    accepts: np.ndarray

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _dead(self) -> set[int]:
        return {
            state
            for state, row in enumerate(self._rows)
            if set(row) == {state} and not self.accepts[state]
        }

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offset of each match at ``start``, shortest first. ``data`` must end in ``SENTINEL_BYTE``."""
        state = 0
        transitions = self._rows
        dead_states = self._dead
        accepts = memoryview(self.accepts)
        for position in range(start, len(data)):
            if accepts[state]:
                yield position
            state = transitions[state][data[position]]
            if state in dead_states:
                return

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that run in lockstep, each speculatively beginning in the start state. Mispredicted
        lanes are then recomputed until they converge with the speculative run, usually within a byte or two.
        """
        padded = data + bytes([SENTINEL_BYTE]) * (-len(data) % _LANE_BYTES)
        steps = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        lane_states = np.empty(steps.shape, self.transitions.dtype)
        current = np.zeros(steps.shape[1], self.transitions.dtype)
        for step, column in enumerate(steps):
            lane_states[step] = current = table.take(current << 8 | column)
        states = lane_states.T.ravel()
        states_view, position = memoryview(states), 0
        for lane in np.flatnonzero(current).tolist():
            position = max(position, (lane + 1) * _LANE_BYTES)
            while position < len(data):
                state = self._rows[states_view[position - 1]][data[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
                position += 1
        return states[: len(data)]


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings matching ``pattern``."""
    return _minimise(
        *_determinise(_GlushkovNfa([pattern], backward=False), anywhere=False)
    )


def compile_reverse_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans reversed text and reports which patterns have a match starting at each byte."""
    if len(patterns) > 63:
        raise ValueError("One automaton holds at most 63 patterns")
    return _minimise(
        *_determinise(_GlushkovNfa(patterns, backward=True), anywhere=True)
    )


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and bitsets of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class _GlushkovNfa:
    """A Glushkov NFA with one state per byte-consuming position in the patterns, plus start state 0."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self.backward = backward
        self.reads, self.follows = [[False] * 256], [0]
        trees = [_parser.parse(pattern.encode("ascii")) for pattern in patterns]
        start = _Fragment(False, 1, 1)
        self.finals = [
            self._joined(start, self._sequence(tree, tree.state.flags)).last
            for tree in trees
        ]

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follows[position] |= right.first
        first = left.first | (right.first if left.optional else 0)
        return _Fragment(
            left.optional and right.optional,
            first,
            right.last | (left.last if right.optional else 0),
        )

    def _sequence(self, items: Sequence, flags: int) -> _Fragment:
        fragments = [self._item(*item, flags) for item in items]
        return reduce(
            self._joined,
            reversed(fragments) if self.backward else fragments,
            _Fragment(),
        )

    def _item(self, opcode, argument, flags: int) -> _Fragment:
        match opcode.name:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, argument)]), flags
                )
                self.reads.append(
                    [
                        byte != SENTINEL_BYTE and bool(regex.match(bytes([byte])))
                        for byte in range(256)
                    ]
                )
                position_bit = 1 << len(self.follows)
                self.follows.append(0)
                return _Fragment(False, position_bit, position_bit)
            case "SUBPATTERN":
                _, add_flags, del_flags, items = argument
                return self._sequence(items, (flags | add_flags) & ~del_flags)
            case "BRANCH":
                branches = [self._sequence(items, flags) for items in argument[1]]
                return _Fragment(*(reduce(or_, parts) for parts in zip(*branches)))
            case "MAX_REPEAT":
                min_count, max_count, items = argument
                is_unbounded = max_count == _parser.MAXREPEAT
                copies = [
                    self._sequence(items, flags)
                    for _ in range(max(min_count, 1) if is_unbounded else max_count)
                ]
                if is_unbounded:
                    self._joined(copies[-1], copies[-1])
                copies[min_count:] = [
                    copy._replace(optional=True) for copy in copies[min_count:]
                ]
                return reduce(self._joined, copies, _Fragment())
        raise ValueError(f"An automaton cannot express {opcode.name}")


def _determinise(
    nfa: _GlushkovNfa, anywhere: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA using subset construction over byte equivalence classes."""
    columns, byte_classes = np.unique(
        np.array(nfa.reads).T, axis=0, return_inverse=True
    )
    class_masks = [
        sum(1 << position for position in np.flatnonzero(column).tolist())
        for column in columns
    ]
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follows[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask | int(anywhere) for mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, final in enumerate(nfa.finals) if subset & final)
        for subset in subsets
    ]
    return np.array(transitions), np.array(accepts), byte_classes.ravel()


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining the state partition until it is stable."""
    groups, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == num_groups:
            _, members = np.unique(groups, return_index=True)
            return Automaton(
                np.ascontiguousarray(groups[transitions[members]][:, byte_classes]),
                accepts[members],
            )
        num_groups = len(group_ids)
