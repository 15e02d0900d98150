"""Word shingles of texts as 64-bit hashes, computed a batch at a time.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, after lower-casing A-Z. A document's shingles are the distinct runs of
``width`` words; a text with fewer words has one shingle, the whole sequence;
a text without words, or NULL, has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
#: Texts are hashed together until they hold so many bytes, which bounds the arrays in use.
_BATCH_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _word_hashes(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word of a buffer that ends with a space."""
    data = np.frombuffer(buffer, np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    terms = _BYTE_CODES[data[~space]] * _powers(int(lengths.max()))[place]
    return starts, mix(np.add.reduceat(terms, first))


def _batches(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(batch[-1])
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes."""
    for batch in _batches(texts):
        starts, words = _word_hashes(b" ".join(batch) + b" ")
        begin = np.cumsum([0, *(len(t) + 1 for t in batch)])
        bounds = np.searchsorted(starts, begin)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            rolled = rolled * _BASE + words[k : k + len(rolled)]
        rolled = mix(rolled)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if hi - lo >= width:
                yield np.unique(rolled[lo : hi - width + 1])
            elif hi > lo:
                whole = hi - lo
                for word in words[lo:hi].tolist():
                    whole = (whole * int(_BASE) + word) % 2**64
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    return len(np.intersect1d(a, b, assume_unique=True))
