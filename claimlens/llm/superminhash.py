"""SuperMinHash signatures of shingle sets.

Every element of a set ranks the signature's slots by its own random
permutation, built step by step: at step j it claims one more slot with the
value j plus a random fraction. A slot keeps its smallest value. As an element
never claims a slot twice, slots are more evenly covered than with independent
hash functions, so the share of equal slots estimates the Jaccard similarity
with less variance. Once every slot holds a value below j, later steps cannot
change anything and the work stops.
"""

from __future__ import annotations

import numpy as np

from claimlens.llm.shingles import mix

_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.cumsum(np.full(1024, _GAMMA), dtype=np.uint64)
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)
#: Elements whose permutations are held at once.
_BLOCK = 2048


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """The signature of a non-empty set of 64-bit hashes, as ``slots`` integers."""
    kept = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), _BLOCK):
        block = elements[start : start + _BLOCK]
        rows = np.arange(len(block))
        order = np.tile(np.arange(slots, dtype=np.int16), (len(block), 1))
        for j in range(slots):
            if int(kept.max()) >> 32 < j:
                break
            drawn = mix(block + _STEPS[j])
            swap = j + ((drawn & _LOW) * np.uint64(slots - j) >> _HIGH).astype(np.int64)
            claimed = order[rows, swap]
            order[rows, swap] = order[:, j]
            np.minimum.at(kept, claimed, np.uint64(j << 32) | drawn >> _HIGH)
    return kept


def band_keys(signed: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of consecutive slots."""
    total = np.zeros(bands, np.uint64)
    for column in signed.reshape(bands, -1).T:
        total = mix(total * _GAMMA + column)
    return total
