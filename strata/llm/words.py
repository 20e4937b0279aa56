"""Words and word windows of UTF-8 texts inside Arrow batches.

Texts arrive as bytes: ASCII white space and letters are single bytes there, so ``bytes`` methods
split and fold them exactly as the corpus rules ask and leave every other character alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

LEFT, RIGHT, STIR = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
SHIFT = np.uint64(32)


def texts(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column one by one; null counts as empty."""
    return (value.as_py() or b"" for value in column)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows that each consist of a left and a right part."""
    mixed = left * LEFT + right * RIGHT
    mixed ^= mixed >> SHIFT
    mixed *= STIR
    mixed ^= mixed >> SHIFT
    return mixed


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive words, by start; none if there are fewer words.

    Windows of one, two, four, ... words are joined from halves, and those lengths add up to the one
    asked for.
    """
    if len(words) < length:
        return words[:0]
    block, size, out, width = words, 1, None, 0
    while length:
        if length & 1:
            fits = len(words) - width - size + 1
            out = block[:fits] if out is None else joined(out[:fits], block[width:][:fits])
            width += size
        length >>= 1
        if length:
            block = joined(block[:-size], block[size:])
            size *= 2
    return out


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a window of ``length`` words that begins at one of ``starts``."""
    edges = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(np.asarray(starts) + length, words), -1)
    return np.cumsum(edges[:-1]) > 0
