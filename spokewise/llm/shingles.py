"""Hashed word shingles of texts, shared by the similarity operators."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers for the words of a shingle, by place.
_PLACE = np.array([xxhash.xxh64_intdigest(b"word", k) | 1 for k in range(32)], np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudo-random permutation of 64-bit integers for each ``seed``."""
    x = x ^ np.uint64(xxhash.xxh64_intdigest(b"mix", seed))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words in ``text``.

    Words are parted by ASCII white space; A-Z count as lower case.  A text of
    fewer words is one shingle as a whole, one without words has none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    n = max(1, len(hashes) - words + 1)
    total = np.full(n, min(len(hashes), words), np.uint64)
    for k in range(min(len(hashes), words)):
        total += hashes[k:k + n] * _PLACE[k]
    return np.unique(mix(total))
