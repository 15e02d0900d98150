"""An adaptive range coder for token ids that works on many blocks at once.

Every block starts with an empty model and can be decoded alone. Its code begins with
its different ids, in the order in which they first occur; after that an id is its
place in that list. Two contexts (the id before it, and the two ids before it) each
predict the id that last followed them. The longer context that knows an id says
which one comes next, and the chance that it is right adapts to how often that was so.
An id that wasn't predicted is coded as one of the block's ids so far, earlier ones
likelier, or as the next new one.

All blocks of a call take the same step together, as one numpy operation each. Only
integers are used, so every machine decodes what another one has encoded.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Ids in a block.
BLOCK = 2048
#: Blocks that are coded together; bounds the memory for their models.
LANES = 2048
#: Ids must be below this.
MAX_IDS = 1 << 22

_DIGIT = np.uint64(32)
#: A follower is its place and, above these bits, how often in a row it came (7 at most).
_PLACE = np.uint16(BLOCK - 1)
_ONCE = np.uint16(BLOCK)
#: Weight of a block's k-th different id, summed over those before it.
_EARLIER = np.concatenate([[0], np.cumsum(16384 // (np.arange(BLOCK) + 8))]).astype(np.uint64)
#: The id that each unit of these weights belongs to.
_OWNER = np.repeat(np.arange(BLOCK, dtype=np.uint16), np.diff(_EARLIER).astype(np.int64))


@dataclass
class Block:
    """``size`` ids, all below ``limit``, as a code, with a checksum of the ids."""

    size: int
    limit: int
    checksum: int
    code: bytes


class CorruptBlock(ValueError):
    """A block's ids don't have the checksum that was stored with it."""


class _Model:
    """What each of some blocks has taught its own model so far."""

    def __init__(self, lanes: int) -> None:
        #: For two ids before and for one: what followed them last.
        self.followers = np.zeros(2 * lanes * BLOCK, np.uint16)
        self.tables = np.arange(2 * lanes).reshape(2, lanes) * BLOCK
        self.contexts = np.zeros((2, lanes), np.int64)
        #: Of 65536, how often a prediction is right, by context and by how often in a row it was.
        self.chances = np.full(lanes * 16, 1 << 14, np.uint16)
        self.lane = np.arange(lanes) * 16

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The place that is likely next, and the chance of it in 256 parts."""
        self._at = self.tables + self.contexts
        self._known = self.followers.take(self._at)
        second, first = self._known
        longer = second > 0
        best = np.where(longer, second, first)
        self._case = self.lane + ((best >> 11) + longer * np.uint16(8))
        self._chance = self.chances.take(self._case)
        return best & _PLACE, (self._chance >> 8).astype(np.uint64)

    def learn(self, places: np.ndarray, right: np.ndarray) -> None:
        """Take in the places that came, and whether they were predicted."""
        chance = self._chance
        less = np.maximum(chance - (chance >> 4), 256)
        self.chances[self._case] = np.where(right, chance + (~chance >> 4), less)
        again = (self._known & _PLACE) == places
        self.followers[self._at] = places + _ONCE + np.minimum(self._known - places, 6 * _ONCE) * again
        self.contexts[0] = (self.contexts[1] * 1265 + places) & (BLOCK - 1)
        self.contexts[1] = places


def _first_places(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every id of every row: whether it is new there, and how many different ids came before its first place."""
    rows = np.arange(len(blocks))[:, None]
    order = np.argsort(blocks, axis=1, kind="stable")
    ids = blocks[rows, order]
    begins = np.ones(ids.shape, bool)
    begins[:, 1:] = ids[:, 1:] != ids[:, :-1]
    at = np.maximum.accumulate(np.where(begins, np.arange(ids.shape[1]), 0), axis=1)
    first = np.empty_like(order)
    first[rows, order] = order[rows, at]
    new = first == np.arange(ids.shape[1])
    return new, (np.cumsum(new, axis=1) - 1)[rows, first]


class _Encoder:
    def __init__(self, lanes: int, width: int) -> None:
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, (1 << 64) - 1, np.uint64)
        self.width = width + 2
        self.digits = np.zeros(lanes * self.width, np.uint32)
        self.at = np.arange(lanes) * self.width + 1

    def put(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each range to the part of this size that starts there."""
        low = self.low + start
        self._carry(np.flatnonzero(low < start))
        self.digits[self.at] = low >> _DIGIT
        short = size >> _DIGIT == 0
        shift = short * _DIGIT
        self.low = low << shift
        self.range = size << shift
        self.at += short

    def _carry(self, lanes: np.ndarray) -> None:
        at = self.at[lanes] - 1
        while len(at):
            self.digits[at] += 1
            at = at[self.digits[at] == 0] - 1

    def codes(self) -> list[bytes]:
        """The digits of all lanes, the shortest that lie in their ranges."""
        last = self.low + np.uint64((1 << 32) - 1)
        self._carry(np.flatnonzero(last < self.low))
        self.digits[self.at] = last >> _DIGIT
        ends = self.at - np.arange(len(self.at)) * self.width + 1
        rows = self.digits.reshape(-1, self.width)
        return [row[1:end].astype("<u4").tobytes() for row, end in zip(rows, ends.tolist(), strict=True)]


class _Decoder:
    def __init__(self, codes: list[bytes]) -> None:
        width = max(map(len, codes)) // 4 + 3
        self.digits = np.frombuffer(b"".join(code.ljust(4 * width, b"\0") for code in codes), "<u4")
        self.at = np.arange(len(codes)) * width + 2
        self.value = self.digits[self.at - 2].astype(np.uint64) << _DIGIT | self.digits[self.at - 1]
        self.range = np.full(len(codes), (1 << 64) - 1, np.uint64)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each range as the encoder did."""
        short = size >> _DIGIT == 0
        shift = short * _DIGIT
        # A damaged code may ask for digits beyond the last; its checksum then fails.
        self.value = (self.value - start) << shift | self.digits.take(self.at, mode="clip") * short
        self.range = size << shift
        self.at += short


def _check(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode(ids: np.ndarray) -> list[Block]:
    """Code ids below MAX_IDS in blocks of BLOCK; the last one may be shorter."""
    ids = np.asarray(ids)
    if len(ids) and int(ids.max()) >= MAX_IDS:
        raise ValueError(f"token ids must be below {MAX_IDS}")
    blocks: list[Block] = []
    for first in range(0, len(ids), BLOCK * LANES):
        blocks += _encode_together(ids[first : first + BLOCK * LANES].astype(np.uint32))
    return blocks


def _encode_together(ids: np.ndarray) -> list[Block]:
    lanes, steps = -(-len(ids) // BLOCK), min(len(ids), BLOCK)
    # The last block is filled up with its last id, which is easy to predict; decoding stops before that.
    grid = np.full((lanes, steps), ids[-1])
    grid.ravel()[: len(ids)] = ids
    limits = grid.max(axis=1).astype(np.uint64) + 1
    places = np.empty((steps, lanes), np.uint16)
    different = np.zeros((steps, lanes), np.uint32)
    narrow = grid.astype(np.uint16) if ids.max() < 1 << 16 else grid
    # Sorting needs many times the memory of the ids, so only some blocks are sorted at a time.
    for at in range(0, lanes, 64):
        new, place = _first_places(narrow[at : at + 64])
        places[:, at : at + 64] = place.T
        row, column = np.nonzero(new)
        different[place[row, column], at + row] = grid[at + row, column]
    del grid, narrow
    counts = places.max(axis=0).astype(np.uint64) + 1
    coder = _Encoder(lanes, steps + int(counts.max()) + 1)
    unit = coder.range // BLOCK
    coder.put(unit * (counts - 1), unit)
    for step in range(int(counts.max())):
        unit = np.where(step < counts, coder.range // limits, coder.range)
        coder.put(unit * different[step], unit)
    del different

    model, total, known = _Model(lanes), _EARLIER[counts], np.zeros(lanes, np.uint16)
    for now in places:
        likely, chance = model.predict()
        right = likely == now
        part = (coder.range >> 8) * chance
        unit = (coder.range - part) // total
        start = _EARLIER.take(now)
        size = np.where(now == known, total, _EARLIER[1:].take(now)) - start
        coder.put(np.where(right, 0, part + unit * start), np.where(right, part, unit * size))
        model.learn(now, right)
        known = np.maximum(known, now + np.uint16(1))
    del model, places
    parts = np.split(ids, range(BLOCK, len(ids), BLOCK))
    return [
        Block(len(part), limit, _check(part), code)
        for part, limit, code in zip(parts, limits.tolist(), coder.codes(), strict=True)
    ]


def decode(blocks: list[Block]) -> np.ndarray:
    """The ids of some blocks, in order. Raises CorruptBlock if a checksum doesn't hold."""
    parts = [ids for first in range(0, len(blocks), LANES) for ids in _decode_together(blocks[first : first + LANES])]
    return np.concatenate([np.empty(0, np.uint32), *parts])


def _decode_together(blocks: list[Block]) -> list[np.ndarray]:
    lanes = len(blocks)
    limits = np.array([block.limit for block in blocks], np.uint64)
    coder = _Decoder([block.code for block in blocks])
    unit = coder.range // BLOCK
    counts = np.minimum(coder.value // unit, BLOCK - 1) + 1
    coder.take(unit * (counts - 1), unit)
    different = np.zeros((int(counts.max()), lanes), np.uint32)
    for step in range(len(different)):
        unit = np.where(step < counts, coder.range // limits, coder.range)
        found = np.minimum(coder.value // unit, limits - 1)
        found *= step < counts
        coder.take(unit * found, unit)
        different[step] = found

    places = np.empty((max(block.size for block in blocks), lanes), np.uint16)
    model, total, known = _Model(lanes), _EARLIER[counts], np.zeros(lanes, np.uint16)
    last = (counts - 1).astype(np.uint16)
    for step in range(len(places)):
        likely, chance = model.predict()
        part = (coder.range >> 8) * chance
        right = coder.value < part
        unit = (coder.range - part) // total
        owner = _OWNER.take(((coder.value - part) // unit).view(np.int64), mode="clip")
        now = np.where(right, likely, np.minimum(np.minimum(owner, known), last))
        start = _EARLIER.take(now)
        size = np.where(now == known, total, _EARLIER[1:].take(now)) - start
        coder.take(np.where(right, 0, part + unit * start), np.where(right, part, unit * size))
        model.learn(now, right)
        known = np.maximum(known, now + np.uint16(1))
        places[step] = now
    del model
    parts = []
    for lane, block in enumerate(blocks):
        parts.append(different[:, lane].take(places[: block.size, lane], mode="clip"))
        if _check(parts[-1]) != block.checksum:
            raise CorruptBlock(f"block {lane} of {lanes} doesn't have the checksum stored with it")
    return parts
