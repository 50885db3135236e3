"""Word n-gram hashing for a single text, for use inside a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
HASH_RANGE = 1 << 63

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of each n-gram."""
    ngram_hashes = word_hashes
    for offset in range(1, n):
        mixed = ngram_hashes[:-1] * _HASH_MULTIPLIER
        ngram_hashes = (mixed ^ (mixed >> 29)) + word_hashes[offset:]
    return ngram_hashes


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles, all below `HASH_RANGE`.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes = hash_words(text.lower().split())
    shingles = np.sort(
        hash_ngrams(word_hashes, min(shingle_size, len(word_hashes))) >> 1
    ).view(np.int64)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
