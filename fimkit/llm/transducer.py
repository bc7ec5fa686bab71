"""Minimal acyclic transducers: sorted terms in little space, each with its place in their order."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def build(terms: Iterable[bytes]) -> pa.Table:
    """The edges of the smallest acyclic automaton that accepts ``terms``, which are distinct and sorted.

    A term is added behind the beginning it shares with the one before it.
    States that no later term can change are then closed: equal ones become
    one. ``skip`` is the number of accepted terms that come before those
    through an edge, so the sum along a term's edges is its place.
    """
    numbers: dict[tuple, int] = {}
    held: list[int] = []
    key, target, skip = [], [], []
    path, last = [(False, [])], b""

    def close(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            state = (final, *edges)
            number = numbers.setdefault(state, len(held))
            if number == len(held):
                before = int(final)
                for byte, to in edges:
                    key.append(number << 8 | byte)
                    target.append(to)
                    skip.append(before)
                    before += held[to]
                held.append(before)
            if path:
                path[-1][1].append((last[len(path) - 1], number))

    for term in terms:
        shared = 0
        for a, b in zip(last, term):
            if a != b:
                break
            shared += 1
        close(shared + 1)
        path += [(False, []) for _ in range(len(term) - shared)]
        path[-1] = (True, path[-1][1])
        last = term
    close(0)
    finals = np.array([state[0] for state in numbers], bool)
    to = np.array(target, np.int32)
    return pa.table({"key": np.array(key, np.int64), "target": to, "skip": np.array(skip, np.int64), "final": finals[to].astype(np.uint8)})


class Transducer:
    """Looks terms up by spelling or by place."""

    def __init__(self, edges: pa.Table):
        self.key, self.target, self.skip, self.final = (edges[c].combine_chunks().to_numpy() for c in edges.column_names)
        self.root = int(self.key[-1] >> 8)

    def places(self, terms: pa.Array) -> np.ndarray:
        """The place of every term (binary or string), or -1 where it isn't accepted. All terms advance together."""
        offsets = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset : terms.offset + len(terms) + 1].astype(np.int64)
        data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
        start, size = offsets[:-1], np.diff(offsets)
        state, place = np.full(len(terms), self.root), np.zeros(len(terms), np.int64)
        found = np.full(len(terms), -1)
        open_terms, step = np.flatnonzero(size > 0), 0
        while len(open_terms):
            key = state[open_terms] << 8 | data[start[open_terms] + step]
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            known = self.key[at] == key
            open_terms, at = open_terms[known], at[known]
            state[open_terms] = self.target[at]
            place[open_terms] += self.skip[at]
            step += 1
            ended = size[open_terms] == step
            accepted = open_terms[ended & (self.final[at] == 1)]
            found[accepted] = place[accepted]
            open_terms = open_terms[~ended]
        return found

    def term(self, place: int) -> bytes:
        """The term at ``place``."""
        state, spelled = self.root, bytearray()
        while True:
            first, end = np.searchsorted(self.key, [state << 8, (state + 1) << 8])
            at = first + int(np.searchsorted(self.skip[first:end], place, "right")) - 1
            if at < first:
                return bytes(spelled)
            spelled.append(int(self.key[at]) & 255)
            place -= int(self.skip[at])
            state = int(self.target[at])
