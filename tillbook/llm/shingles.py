"""Word shingle extraction and hashing.

Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width yields a single shingle of all its words, and a text without words yields none.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from tillbook.llm.setsketch import mix64


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles as tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(width, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
