"""Case and punctuation folding of UTF-8 bytes, and hashed character n-grams over them."""

from __future__ import annotations

import numpy as np

SPACE = 0x20

_FOLD = np.full(256, SPACE, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

#: Odd multipliers, one for each place in an n-gram.
_PLACES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32)


def fold(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z and the capital letters of Latin-1 in lower case, and ASCII non-letters as
    spaces. Lengths do not change."""
    out = _FOLD[data]
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = lead[(out[lead] >= 0x80) & (out[lead] <= 0x9E) & (out[lead] != 0x97)]
    out[capital] += 0x20
    return out


def ngram_buckets(folded: np.ndarray, lengths: tuple[int, ...], bits: int) -> list[np.ndarray]:
    """For each of the rising ``lengths``, the bucket, of 2**bits, of the n-gram starting at each place.

    Bucket 0 is for n-grams that start with two spaces and for places with too few bytes left.
    """
    wide = np.zeros(len(folded) + lengths[-1], np.uint32)
    wide[:len(folded)] = folded
    size = len(folded)
    blank = np.ones(size, bool)
    blank[:-1] = (folded[:-1] == SPACE) & (folded[1:] == SPACE)
    code, out = np.zeros(size, np.uint32), []
    for i in range(lengths[-1]):
        code += (wide[i:i + size] + np.uint32(1)) * _PLACES[i]
        if i + 1 in lengths:
            bucket = code ^ (code >> np.uint32(15))
            bucket *= np.uint32(0x2C1B3C6D)
            bucket >>= np.uint32(32 - bits)
            np.maximum(bucket, 1, out=bucket)
            bucket[blank] = 0
            bucket[max(0, size - i):] = 0
            out.append(bucket)
    return out
