"""Minimal acyclic transducer: a sorted vocabulary that gives each term its place in the order.

Terms share their beginnings and their endings, so millions of them stay small.
Every transition carries the number of terms that it passes over; their sum along
a term is its ordinal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Transducer(NamedTuple):
    """Transitions sorted by state and byte. States below ``start`` were finished first."""

    edge: np.ndarray      # state * 256 + byte
    to: np.ndarray        # state after the transition
    skipped: np.ndarray   # terms before those that take the transition, within the state
    final: np.ndarray     # whether a term ends in the state
    start: int

    def ordinals(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Ordinal of each span of bytes, -1 for those that are no term. All spans advance together."""
        out = np.full(len(start), -1, dtype=np.int64)
        live, at, end = np.arange(len(start)), start, start + length
        state, total = np.full(len(start), self.start), np.zeros(len(start), dtype=np.int64)
        while len(live) and len(self.edge):
            key = state * 256 + data[at]
            place = np.minimum(np.searchsorted(self.edge, key), len(self.edge) - 1)
            known = self.edge[place] == key
            live, at, end, place, total = live[known], at[known] + 1, end[known], place[known], total[known]
            state, total = self.to[place], total + self.skipped[place]
            ended = at == end
            hit = ended & self.final[state]
            out[live[hit]] = total[hit]
            live, at, end, state, total = (x[~ended] for x in (live, at, end, state, total))
        return out


def build(terms: list[bytes]) -> Transducer:
    """Build the transducer of distinct, non-empty terms in ascending order.

    The states along the last term stay open. As soon as a new term leaves them,
    they are finished and merged with equal ones.
    """
    finished: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    ends, branches = [False], [[]]
    last = b""

    def finish(depth: int) -> None:
        while len(ends) > depth + 1:
            state = finished.setdefault((ends.pop(), tuple(branches.pop())), len(finished))
            branches[-1].append((last[len(ends) - 1], state))

    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        finish(shared)
        for _ in term[shared:]:
            ends.append(False)
            branches.append([])
        ends[-1], last = True, term
    finish(0)
    start = finished.setdefault((ends[0], tuple(branches[0])), len(finished))

    below = np.zeros(len(finished), dtype=np.int64)
    rows = []
    for state, (final, edges) in enumerate(finished):
        count = int(final)
        for byte, to in edges:
            rows.append((state * 256 + byte, to, count))
            count += int(below[to])
        below[state] = count
    edge, to, skipped = np.array(rows, dtype=np.int64).reshape(-1, 3).T.copy()
    return Transducer(edge, to, skipped, np.array([final for final, _ in finished]), start)
