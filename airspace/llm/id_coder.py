"""Compression of token ids by context mixing and range coding.

Ids are cut into blocks that start from an empty model, so any block can be
read alone.  All blocks of a call advance in step, one id at a time, which
turns the sequential coder into numpy operations over blocks.

For the next id, the last id seen after the same two ids and the last one seen
after the same single id each get a share of the probability, by how often such
predictions have come true in the block.  The rest follows how often ids of
each range occurred.  The mixed probability goes to one range coder per block.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block.
BLOCK = 2048
#: Ids must be below this.
MAX_ID = 1 << 16

_SLOTS = 1024  # remembered contexts per order and block
_TOTAL_BITS = 30  # a probability is a share of 2^30
_LOW = np.uint64(1 << 48)  # the range is widened by 16 bits below this
_WORD = np.uint64(16)
_STEADY = 16  # levels of trust in a prediction
_MOST = 0.92  # largest share of one prediction


def _ranges() -> np.ndarray:
    """Starts of the id ranges: finer for small ids, which are the frequent ones, at most 1024 wide."""
    starts, at = [], 0
    while at < MAX_ID:
        starts.append(at)
        at += min(1024, max(32, 1 << (at.bit_length() - 3)) if at else 32)
    return np.array([*starts, MAX_ID], np.int64)


_STARTS = _ranges()
_SHIFTS = np.log2(np.diff(_STARTS)).astype(np.int64)  # every width is a power of two
_RANGE_OF = np.repeat(np.arange(len(_SHIFTS)), 1 << _SHIFTS)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a // b`` by way of floats, which is faster and exact for numbers of up to 31 bits."""
    return (a / b).astype(np.int64)


class _Order:
    """The last id seen after each recent context, for every block."""

    def __init__(self, blocks: int):
        # An id, and in the low four bits how far to trust it.
        self.known = np.zeros(blocks * _SLOTS, np.uint32)
        self.base = np.arange(blocks) * _SLOTS
        self.score = np.arange(blocks) * _STEADY
        # Hits and trials of predictions by trust; at first, trust is taken at its word.
        self.hits = np.tile(np.arange(_STEADY) * 2.0 + 0.1, blocks)
        self.trials = np.tile(np.arange(_STEADY) * 2.0 + 2.0, blocks)

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.at = self.base + context
        known = self.known.take(self.at).astype(np.int64)
        self.guess, self.trust = known >> 4, known & 15
        self.place = self.score + self.trust
        self.hit, self.tried = self.hits.take(self.place), self.trials.take(self.place)
        return self.guess, self.hit / self.tried

    def learn(self, ids: np.ndarray) -> None:
        hit = self.guess == ids
        self.hits[self.place] = self.hit + hit
        self.trials[self.place] = self.tried + 1
        trust = np.where(hit, np.minimum(self.trust + 1, _STEADY - 1), self.trust >> 2)
        self.known[self.at] = np.where(self.trust == 0, ids, self.guess) << 4 | trust


class _Model:
    """Mixed predictions for the next id of every block, as shares of one integer interval."""

    def __init__(self, blocks: int):
        self.one, self.two = _Order(blocks), _Order(blocks)
        self.last = self.older = np.zeros(blocks, np.int64)
        self.blocks, self.lane = blocks, np.arange(blocks)
        # Running counts over the id ranges, each starting at one.
        self.edges = np.arange(len(_SHIFTS) + 1, dtype=np.int16)[:, None]
        self.counts = np.repeat(self.edges, blocks, axis=1)
        self.seen = len(_SHIFTS)

    def predict(self) -> None:
        total = 1 << _TOTAL_BITS
        self.guess1, share1 = self.one.predict(self.last & _SLOTS - 1)
        self.guess2, share2 = self.two.predict(self.last * 40503 + self.older * 9973 >> 3 & _SLOTS - 1)
        # Neither prediction takes everything, so each id keeps a positive share.
        self.share2 = (np.minimum(share2, _MOST) * total).astype(np.int64)
        self.share1 = (np.minimum(share1, _MOST) * (total - self.share2)).astype(np.int64)
        self.unit = (total - self.share1 - self.share2) // self.seen

    def _by_count(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of an id range, and the width of one id in it, by counts alone."""
        place = which * self.blocks + self.lane
        start = self.counts.take(place) * self.unit
        end = self.counts.take(place + self.blocks) * self.unit
        return start, end - start >> _SHIFTS.take(which)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the share of ``ids``."""
        which = _RANGE_OF.take(ids)
        start, width = self._by_count(which)
        start += (ids - _STARTS.take(which)) * width
        start += (ids > self.guess1) * self.share1
        start += (ids > self.guess2) * self.share2
        width += (ids == self.guess1) * self.share1
        width += (ids == self.guess2) * self.share2
        return start, width

    def find(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids whose shares hold ``point``, with start and width of those shares."""
        start1, width1 = self.interval(self.guess1)
        start2, width2 = self.interval(self.guess2)
        after1, after2 = point >= start1 + width1, point >= start2 + width2
        skipped = after1 * self.share1 + after2 * self.share2
        plain = point - skipped
        below = self.counts[1:] <= _ratio(plain, self.unit).astype(np.int16)
        which = np.minimum(below.view(np.int8).sum(axis=0, dtype=np.int8), len(_SHIFTS) - 1).astype(np.int64)
        start, width = self._by_count(which)
        # Where a guess holds the point, this finds nothing of use and is replaced.
        inside = np.minimum(_ratio(np.maximum(plain - start, 0), width), (1 << _SHIFTS.take(which)) - 1)
        ids, start = _STARTS.take(which) + inside, start + inside * width + skipped
        for guess, begin, size, after in (
            (self.guess1, start1, width1, after1), (self.guess2, start2, width2, after2)
        ):
            hit = (point >= begin) & ~after
            ids, start, width = np.where(hit, guess, ids), np.where(hit, begin, start), np.where(hit, size, width)
        return ids, start, width

    def learn(self, ids: np.ndarray) -> None:
        self.one.learn(ids)
        self.two.learn(ids)
        # The sign bit spread out is -1 for every edge after the id's range.
        self.counts -= _RANGE_OF.take(ids).astype(np.int16) - self.edges >> 15
        self.seen += 1
        self.older, self.last = self.last, ids


def encode(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The blocks of ``ids`` compressed, and the CRC-32 of each block's ids as 32-bit little-endian."""
    if not len(ids):
        return [], []
    if ids.max() >= MAX_ID:
        raise ValueError(f"token ids must be below {MAX_ID}")
    blocks = -(-len(ids) // BLOCK)
    steps = min(BLOCK, len(ids))
    lanes = np.zeros((blocks, steps), np.int64)
    lanes.reshape(-1)[: len(ids)] = ids
    lanes = np.ascontiguousarray(lanes.T)
    model, lane = _Model(blocks), np.arange(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    words = np.zeros((2 * steps + 2, blocks), np.uint32)
    used = np.zeros(blocks, np.int64)
    for now in lanes:
        model.predict()
        start, width = model.interval(now)
        unit = span >> np.uint64(_TOTAL_BITS)
        moved = low + unit * start.view(np.uint64)
        if (carry := np.flatnonzero(moved < low)).size:
            words[used[carry] - 1, carry] += 1
        low, span = moved, unit * width.view(np.uint64)
        while (short := np.flatnonzero(span < _LOW)).size:
            words[used[short], short] = low[short] >> np.uint64(48)
            used[short] += 1
            low[short] <<= _WORD
            span[short] <<= _WORD
        model.learn(now)
    # One more word names a point inside the final interval.
    top = (low >> np.uint64(48)) + np.uint64(1)
    words[used, lane] = top
    for place in range(int(used.max()), 0, -1):
        words[place - 1] += words[place] >> 16
    packed = np.ascontiguousarray(words.T.astype("<u2"))
    plain = ids.astype("<u4")
    return (
        [packed[i, : used[i] + 1].tobytes() for i in range(blocks)],
        [zlib.crc32(plain[i * BLOCK : (i + 1) * BLOCK]) for i in range(blocks)],
    )


def decode(payloads: list[bytes], checksums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` packed; raises ``ValueError`` for a damaged block."""
    blocks, steps = len(payloads), min(BLOCK, count)
    if not blocks:
        return np.empty(0, "<u4")
    longest = max(map(len, payloads)) // 2 + 6
    words = np.zeros((longest, blocks), np.uint64)
    for i, payload in enumerate(payloads):
        words[: len(payload) // 2, i] = np.frombuffer(payload, "<u2")
    model = _Model(blocks)
    code, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    for place in range(4):
        code = code << _WORD | words[place]
    used = np.full(blocks, 4)
    lanes = np.empty((steps, blocks), "<u4")
    for step in range(steps):
        model.predict()
        unit = span >> np.uint64(_TOTAL_BITS)
        point = np.minimum(code // unit, np.uint64((1 << _TOTAL_BITS) - 1)).view(np.int64)
        now, start, width = model.find(point)
        code -= unit * start.view(np.uint64)
        span = unit * width.view(np.uint64)
        while (short := np.flatnonzero(span < _LOW)).size:
            code[short] = code[short] << _WORD | words[np.minimum(used[short], longest - 1), short]
            used[short] += 1
            span[short] <<= _WORD
        model.learn(now)
        lanes[step] = now
    ids = np.ascontiguousarray(lanes.T).reshape(-1)[:count]
    for i, checksum in enumerate(checksums):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK]) != checksum:
            raise ValueError(f"block {i} is damaged")
    return ids
