"""Sliding-window Viterbi segmentation of a character stream into subword pieces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf

# The unigram model scores an unknown character this far below its least likely piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


class Lattice:
    """The pieces available to a path. Any single character is a piece, even if unknown."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = scores
        self.prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self.window = max(map(len, scores), default=1)

    def step(self, previous: str, piece: str) -> float:
        """Return the transition score for appending ``piece`` to a path ending in ``previous``."""
        raise NotImplementedError


class UnigramLattice(Lattice):
    """Lattice whose scores are log probabilities, so the best path is the most likely one."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def step(self, previous: str, piece: str) -> float:
        return self.scores.get(piece, self._unknown)


class MergeLattice(Lattice):
    """Lattice whose scores are byte-pair encoding (BPE) merge priorities.

    The best path matches the BPE output. A sequence of pieces is the BPE output if and only if
    every adjacent pair re-encodes to the same two pieces in isolation. Allowing only those
    transitions leaves a single path to each boundary.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merge_pair)

    def step(self, previous: str, piece: str) -> float:
        return 0.0 if self._stay_apart(previous, piece) else -inf

    def _merge_pair(self, previous: str, piece: str) -> bool:
        symbols = list(previous + piece)
        while True:
            priorities = [
                self.scores.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-inf)
            if max_priority == -inf:
                return symbols == ([previous, piece] if previous else [piece])
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


@dataclass(slots=True, eq=False)
class _Boundary:
    """The best path to a position: its score, last piece and backpointer to that piece's start."""

    position: int
    score: float
    piece: str
    back: _Boundary | None


class StreamingViterbi:
    """Decoder that accepts chunks of any size and emits pieces once later text cannot change them.

    A boundary stays open only while a piece starting there could still be completed, so there is at
    most one per character of the longest piece. Everything before the point where their backpointer
    paths converge is final, so it is committed and released from memory.
    """

    def __init__(self, lattice: Lattice) -> None:
        self._lattice = lattice
        self._open = [("", _Boundary(0, 0.0, "", None))]

    def feed(self, text: str) -> list[str]:
        """Consume a chunk of text and return the newly finalized pieces."""
        committed = []
        for start in range(0, len(text), self._lattice.window):
            self._advance(text[start : start + self._lattice.window])
            committed += _commit(self._convergence())
        return committed

    def finish(self, text: str = "") -> list[str]:
        """Consume the last chunk of text and return all remaining pieces."""
        committed = self.feed(text[: -self._lattice.window])
        self._advance(text[-self._lattice.window :])
        return committed + _commit(self._open[-1][1])

    def _advance(self, text: str) -> None:
        scores = self._lattice.scores
        prefixes = self._lattice.prefixes
        step = self._lattice.step
        for position, character in enumerate(text, self._open[-1][1].position + 1):
            best = _Boundary(position, -inf, "", None)
            still_open = []
            for prefix, start in self._open:
                piece = prefix + character
                if piece in prefixes:
                    still_open.append((piece, start))
                if piece in scores or not prefix:
                    score = start.score + step(start.piece, piece)
                    if score > best.score:
                        best.score, best.piece, best.back = score, piece, start
            still_open.append(("", best))
            self._open = still_open

    def _convergence(self) -> _Boundary:
        """Return the lowest common ancestor of all open boundaries."""
        ancestor = self._open[0][1]
        for _, other in self._open[1:]:
            while other is not ancestor:
                if other.position > ancestor.position:
                    other = other.back
                else:
                    ancestor = ancestor.back
        return ancestor


def _commit(end: _Boundary) -> list[str]:
    pieces, boundary = [], end
    while boundary.back is not None:
        pieces.append(boundary.piece)
        boundary = boundary.back
    end.back = None
    return pieces[::-1]
