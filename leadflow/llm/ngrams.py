"""Hashed character n-grams of texts, as both text classifiers use them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Characters handled at a time, so a very long text needs no more memory than this many.
CHUNK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter or a mark on one."""
    return np.array([chr(c).isalpha() or 0x300 <= c < 0x370 for c in range(0x110000)])


def letter_codes(text: str | None) -> np.ndarray:
    """Code points of the lower-cased letters; whatever stands between words is one blank.

    The result begins and ends with a blank, or is empty if the text has no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return np.empty(0, np.uint32)
    codes = np.where(letters, codes, np.uint32(32))
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    codes = codes[kept]
    start = [] if codes[0] == 32 else [32]
    end = [] if codes[-1] == 32 else [32]
    return np.concatenate([start, codes, end]).astype(np.uint32)


def ngram_buckets(codes: np.ndarray, shortest: int, longest: int, buckets: int):
    """Yield arrays of bucket numbers (``buckets``: a power of two), one per n-gram in the text."""
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for start in range(0, len(codes), CHUNK):
        part = codes[start:start + CHUNK + longest - 1]
        value = np.zeros(len(part), np.uint32)
        for n in range(1, longest + 1):
            ends = len(part) - n + 1
            if ends <= 0:
                break
            value = (value[:ends] + part[n - 1:]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            if n >= shortest:
                yield (value[:CHUNK] * np.uint32(0x85EBCA77)) >> shift
