"""64-bit hashes of words and word sequences, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multipliers that mix word hashes by position.
_POSITION = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
    dtype=np.uint64,
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; words are split at ASCII white space and A-Z is lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words, in order.

    A shorter, non-empty text counts as one run of all its words.
    """
    width = min(width, len(words))
    if not width:
        return words
    runs = len(words) - width + 1
    total = np.full(runs, width, np.uint64)
    for i in range(width):
        total += words[i : i + runs] * _POSITION[i]
    return mix(total)
