"""Hashes of a text's words, computed on its bytes as a whole."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes hashed at once. A longer run without white space counts as several words.
SEGMENT = 1 << 20
BLANK, LETTER, SIGN = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15

#: What a byte belongs to; all bytes of characters beyond ASCII count as letters.
KIND = np.full(256, SIGN, "uint8")
KIND[128:] = LETTER
KIND[[b for b in range(128) if chr(b).isalnum()]] = LETTER
KIND[[b for b in range(33)] + [127]] = BLANK


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up = np.full(SEGMENT, _BASE, "uint64")
    down = np.full(SEGMENT, pow(_BASE, -1, 1 << 64), "uint64")
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None, signs: bool = False, first: int = SEGMENT) -> np.ndarray:
    """64-bit hashes of a text's words in order, or of their `first` bytes.

    With `signs`, runs of other characters count as words too.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), "uint8")
    found = []
    start = 0
    while start < len(data):
        end = min(start + SEGMENT, len(data))
        if end < len(data):
            blanks = np.flatnonzero(KIND[data[start:end]] == BLANK)
            end = start + int(blanks[-1]) + 1 if len(blanks) else end
        part = data[start:end]
        kind = KIND[part]
        edges = np.r_[0, np.flatnonzero(kind[1:] != kind[:-1]) + 1]
        ends = np.r_[edges[1:], len(part)]
        chosen = kind[edges] != BLANK if signs else kind[edges] == LETTER
        up, down = _powers()
        sums = np.r_[np.uint64(0), np.cumsum((part + np.uint64(1)) * up[: len(part)], dtype="uint64")]
        begin = edges[chosen]
        end_of = np.minimum(ends[chosen], begin + first)
        found.append(mixed((sums[end_of] - sums[begin]) * down[begin]))
        start = end
    return np.concatenate(found) if found else np.empty(0, "uint64")
