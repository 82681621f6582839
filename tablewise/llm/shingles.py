"""Hashes of words and of runs of words (shingles)."""

from __future__ import annotations

import numpy as np

#: Odd multipliers that mix neighbouring hashes; their order matters.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbours; none if there are fewer."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = (total ^ (hashes[i: i + n] * MIX[i % len(MIX)])) * MIX[(i + 1) % len(MIX)]
        total ^= total >> np.uint64(29)
    return total
