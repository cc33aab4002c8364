"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of bytes other than the ASCII blanks (space and 0x09-0x0D);
only A-Z are lower-cased.  Python's ``bytes.lower`` and ``bytes.split`` have
exactly these rules.
"""

from __future__ import annotations

import numpy as np
import xxhash

_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)


def split_words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.  A text with fewer
    words than ``size`` is one shingle; a text without words has none."""
    hashes = word_hashes(split_words(text))
    if len(hashes) == 0:
        return hashes
    width = min(size, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total + hashes[i : i + count] * _FACTORS[i % len(_FACTORS)])
    return np.unique(total)
