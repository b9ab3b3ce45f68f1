"""Adaptive context-mixing range coder for token ids.

Each block of ids is coded on its own. For every id, three predictions are
mixed into one distribution: order 0 (how often ids of each size class came up
in the block), order 1 and order 2 (the id that last followed the previous one
or two ids, trusted as far as such guesses have come true). The range coder
then spends about log2(1/p) bits on the id. Decoding repeats the same steps.

All blocks of a call advance together, one id at a time, so that each numpy
operation works on hundreds of independent blocks.
"""

from __future__ import annotations

import numpy as np

#: Ids in a block. The model starts afresh in each, so any block can be read alone.
BLOCK = 4096
#: Blocks coded side by side.
LANES = 1024
_SLOTS, _CLASSES, _LEVELS, _REBUILD = 4096, 64, 8, 64
_LOW32 = (1 << 32) - 1


class _Model:
    """State of the predictions of ``n`` blocks over ids below ``size``."""

    def __init__(self, n: int, size: int):
        edges = np.unique(np.append(np.geomspace(1, size, _CLASSES).astype(np.int64) - 1, size))
        self.first, self.width = edges[:-1], np.diff(edges)
        self.of = np.repeat(np.arange(len(self.width)), self.width)
        self.lane, self.seen = np.arange(n), np.ones((n, len(self.width)), np.int64)
        self.previous = np.zeros((2, n), np.int64)
        self.guess = np.zeros((2, n * _SLOTS), np.int32)
        self.trust = np.zeros((2, n * _SLOTS), np.int8)
        self.right = np.full((2, n * _LEVELS), 0.5)
        self.tried = np.full((2, n * _LEVELS), 2.0)
        self.steps = 0

    def predict(self, n: int) -> None:
        """Set the mixed distribution of the next id of the first ``n`` blocks."""
        if self.steps % _REBUILD == 0:
            self.each = 1 + self.seen[:n] * 1024 // self.width
            total = np.cumsum(self.each * self.width, axis=1)
            self.total, self.below = total[:, -1], total - self.each * self.width
        self.n, lane = n, self.lane[:n]
        one, two = self.previous[:, :n]
        self.slot = (lane * _SLOTS + one * 40503 % 65521 % _SLOTS,
                     lane * _SLOTS + (one * 40503 + two * 30011) % 65521 % _SLOTS)
        self.guesses, self.levels, self.mass = [], [], []
        for k in (0, 1):
            level = lane * _LEVELS + self.trust[k][self.slot[k]]
            hit = self.right[k][level] / self.tried[k][level]
            self.guesses.append(self.guess[k][self.slot[k]])
            self.levels.append(level)
            self.mass.append((self.total[:n] * np.minimum(hit / (1.0 - hit), 7.0)).astype(np.int64))
        self.all = self.total[:n] + self.mass[0] + self.mass[1]

    def interval(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids ``x`` lie in the distribution: start and share."""
        lane, kind = self.lane[:self.n], self.of[x]
        share = self.each[lane, kind]
        start = self.below[lane, kind] + share * (x - self.first[kind])
        for guess, mass in zip(self.guesses, self.mass):
            start = start + mass * (guess < x)
            share = share + mass * (guess == x)
        return start, share

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose interval holds the positions ``at``."""
        lane = self.lane[:self.n]
        x, done = np.zeros(self.n, np.int64), np.zeros(self.n, bool)
        swap = self.guesses[0] > self.guesses[1]
        for guess, mass in ((np.where(swap, self.guesses[1], self.guesses[0]), np.where(swap, self.mass[1], self.mass[0])),
                            (np.where(swap, self.guesses[0], self.guesses[1]), np.where(swap, self.mass[0], self.mass[1]))):
            kind = self.of[guess]
            share = self.each[lane, kind]
            start = self.below[lane, kind] + share * (guess - self.first[kind])
            behind = at >= start + share + mass
            here = ~done & ~behind & (at >= start)
            x[here], done[here] = guess[here], True
            at = at - mass * behind
        kind = (self.below[:self.n] <= at[:, None]).sum(1) - 1
        rest = self.first[kind] + (at - self.below[lane, kind]) // self.each[lane, kind]
        return np.where(done, x, rest)

    def learn(self, x: np.ndarray) -> None:
        n = self.n
        self.seen[self.lane[:n], self.of[x]] += 1
        for k in (0, 1):
            good = self.guesses[k] == x
            self.right[k][self.levels[k]] += good
            self.tried[k][self.levels[k]] += 1
            trust = self.trust[k][self.slot[k]]
            self.trust[k][self.slot[k]] = np.where(good, np.minimum(trust + 1, _LEVELS - 1), trust // 2)
            self.guess[k][self.slot[k]] = x
        self.previous[1, :n] = self.previous[0, :n]
        self.previous[0, :n] = x
        self.steps += 1


def encode_blocks(ids: np.ndarray, size: int) -> tuple[list[bytes], np.ndarray]:
    """Code ``ids`` (each below ``size``) in blocks; the payloads and their id counts."""
    counts = np.full(-(-len(ids) // BLOCK), BLOCK)
    if len(ids) % BLOCK:
        counts[-1] = len(ids) % BLOCK
    payloads: list[bytes] = []
    for k in range(0, len(counts), LANES):
        payloads += _encode(ids[k * BLOCK:(k + LANES) * BLOCK], counts[k:k + LANES], size)
    return payloads, counts


def _encode(ids: np.ndarray, counts: np.ndarray, size: int) -> list[bytes]:
    n = len(counts)
    table = np.zeros(n * BLOCK, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(n, BLOCK).T)
    model = _Model(n, size)
    low, span = np.zeros(n, np.int64), np.full(n, (1 << 48) - 1)
    out, used = np.zeros((n, 2 * BLOCK + 8), np.int64), np.zeros(n, np.int64)
    for t in range(int(counts.max())):
        live = n if t < counts[-1] else n - 1  # only the last block may be short
        model.predict(live)
        x = table[t, :live]
        start, share = model.interval(x)
        unit = span[:live] // model.all
        low[:live] += unit * start
        span[:live] = unit * share
        model.learn(x)
        while len(small := np.flatnonzero(span[:live] <= _LOW32)):
            out[small, used[small]] = low[small] >> 32
            used[small] += 1
            low[small] = (low[small] & _LOW32) << 16
            span[small] <<= 16
    for digit in (low >> 32, (low >> 16) & 0xFFFF, low & 0xFFFF):
        out[np.arange(n), used] = digit
        used += 1
    while (carry := out >> 16).any():
        out &= 0xFFFF
        out[:, :-1] += carry[:, 1:]
    return [row[:k].astype("<u2").tobytes() for row, k in zip(out, used)]


def decode_blocks(payloads: list[bytes], counts: np.ndarray, size: int) -> np.ndarray:
    """The ids of blocks in the given order; the blocks may come from several files."""
    ids = np.zeros(int(counts.sum()), np.uint32)
    begins = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    for k in range(0, len(order), LANES):
        some = order[k:k + LANES]
        table = _decode([payloads[i] for i in some], counts[some], size)
        for row, i in enumerate(some):
            ids[begins[i]:begins[i] + counts[i]] = table[:counts[i], row]
    return ids


def _decode(payloads: list[bytes], counts: np.ndarray, size: int) -> np.ndarray:
    n = len(payloads)
    digits = np.zeros((n, max(map(len, payloads)) // 2 + 4), np.int64)
    for row, payload in enumerate(payloads):
        digits[row, :len(payload) // 2] = np.frombuffer(payload, "<u2")
    model = _Model(n, size)
    code, used = (digits[:, 0] << 32) | (digits[:, 1] << 16) | digits[:, 2], np.full(n, 3)
    span, table = np.full(n, (1 << 48) - 1), np.zeros((int(counts.max()), n), np.uint32)
    live = n
    for t in range(len(table)):
        while counts[live - 1] <= t:
            live -= 1
        model.predict(live)
        unit = span[:live] // model.all
        x = model.find(np.minimum(code[:live] // unit, model.all - 1))
        start, share = model.interval(x)
        code[:live] -= unit * start
        span[:live] = unit * share
        table[t, :live] = x
        model.learn(x)
        while len(small := np.flatnonzero(span[:live] <= _LOW32)):
            code[small] = (code[small] << 16) | digits[small, used[small]]
            used[small] += 1
            span[small] <<= 16
    return table
