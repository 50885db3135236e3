"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in rank order.

Words are concatenated and stored as linked lists of tokens. An inverted index maps each token pair
to its positions, so a merge is applied to all words in one step and only the two neighbours of each
merged position need to be re-evaluated.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

# Sentinel for word separators, tokens removed by a merge, and pairs that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules derived from a vocabulary: two tokens merge if their concatenation is in it.

    A token's rank is also its id. The vocabulary must contain all 256 single-byte tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ids = zip(
            *merges, (_NO_RANK << 32 | _NO_RANK, _NO_RANK), strict=True
        )
        self._pairs = np.array(pair_keys, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    def replay(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``word_offsets``, returning token ids and their offsets.

        The result is equivalent to repeatedly merging each word's lowest-ranked pair, leftmost
        first on ties, until no merge applies.
        """
        tokens = np.insert(self._byte_ids[data], word_offsets, _NO_RANK)
        all_positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos = all_positions - 1
        next_pos = all_positions + 1
        index = _PairIndex(len(tokens))
        index.enter(all_positions[:-1], self._ranks(tokens[:-1], tokens[1:]))
        separators = word_offsets + np.arange(len(word_offsets))
        while index:
            rank, candidates = index.take_lowest()
            if not len(candidates):
                continue
            positions = _drop_overlapping_pairs(candidates, next_pos)
            merged = np.full(len(positions), rank)
            successors = next_pos[next_pos[positions]]
            left_tokens = tokens[prev_pos[positions]]
            left_tokens[1:][successors[:-1] == positions[1:]] = rank
            left = self._ranks(left_tokens, merged)
            right = self._ranks(merged, tokens[successors])
            # If a merge creates a lower-ranked pair, defer the word's remaining merges behind it.
            if (creates_lower_rank := np.minimum(left, right) < rank).any():
                mask = _mask_through_first_marked(
                    creates_lower_rank, separators.searchsorted(positions)
                )
                positions = positions[mask]
                successors = successors[mask]
                left = left[mask]
                right = right[mask]
                index.enter(candidates, np.full(len(candidates), rank))

            removed = next_pos[positions]
            tokens[positions], tokens[removed] = rank, _NO_RANK
            next_pos[positions], prev_pos[successors] = successors, positions
            index.strike(removed)
            index.enter(positions, right)
            index.enter(prev_pos[positions], left)
        remaining = np.flatnonzero(tokens != _NO_RANK)
        return tokens[remaining], remaining.searchsorted(separators)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_RANK
        )


class _PairIndex:
    """Inverted index from merge rank to the positions of mergeable pairs.

    Uses lazy deletion: a position is re-indexed when its pair changes, and the stale entry is
    skipped when popped.
    """

    def __init__(self, size: int) -> None:
        self._current = np.full(size, _NO_RANK, np.int32)
        self._places: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._waiting)

    def enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Insert or update the rank of the pair starting at each position."""
        self._current[positions] = ranks
        order = ranks.argsort()
        positions = positions[order]
        ranks = np.append(ranks[order], np.int32(_NO_RANK))
        bounds = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[bounds].tolist(), pairwise(bounds), strict=False
        ):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._waiting, rank)
            self._places[rank].append(positions[start:end])

    def strike(self, positions: np.ndarray) -> None:
        """Invalidate the pairs starting at these positions."""
        self._current[positions] = _NO_RANK

    def take_lowest(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and return it with its still-valid positions, in ascending order."""
        rank = heapq.heappop(self._waiting)
        positions = np.concatenate(self._places.pop(rank))
        return rank, np.sort(positions[self._current[positions] == rank])


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a chain of overlapping pairs (e.g. ``aaaa``), leftmost first."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    chain_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return positions[(indices - chain_starts) % 2 == 0]


def _mask_through_first_marked(marked: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Select each word's entries up to and including its first marked one. Requires sorted ids."""
    prior_counts = marked.cumsum() - marked
    return prior_counts == prior_counts[word_ids.searchsorted(word_ids)]
