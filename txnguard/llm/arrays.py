"""Vectorised text helpers for Arrow batches inside Spark tasks.

Texts are handled as one UTF-8 byte array with document offsets, so that a
batch costs a few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; a longer single text is one slice.
#: Word tables take up to a hundred times as much memory.
SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``limit`` text bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(size, np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null as empty) and the documents' offsets."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and document numbers of the runs without ASCII white space."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    word = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _K2
    h = (h ^ (h >> np.uint64(29))) * _K1
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, eight bytes a step."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    size = ends - starts
    h = size.astype(np.uint64) * _K1
    live, at = np.arange(len(starts)), 0
    while len(live):
        left = size[live] - at
        part = eight[starts[live] + at] & _KEEP[np.minimum(left, 8)]
        h[live] = mix(h[live] ^ (part * _K2))
        live, at = live[left > 8], at + 8
    return h


def shingle_hashes(words: np.ndarray, docs: np.ndarray, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct ``size``-word shingles, sorted within
    the document, and their offsets. A document of fewer words has its whole
    sequence as the one shingle; one without words has none."""
    count = np.bincount(docs, minlength=n_docs)
    first = np.concatenate(([0], np.cumsum(count)))
    short = np.flatnonzero((count > 0) & (count < size))
    n = len(words) - size + 1
    h = np.zeros(max(n, 0), np.uint64)
    for k in range(size):
        h = mix(h * _K1 + words[k:k + n]) if n > 0 else h
    whole = docs[:n] == docs[size - 1:] if n > 0 else np.zeros(0, bool)
    h, owner = h[whole], docs[:max(n, 0)][whole]
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            extra[has] = mix(extra[has] * _K1 + words[first[short[has]] + k])
        h, owner = np.concatenate((h, mix(extra + count[short].astype(np.uint64)))), np.concatenate((owner, short))
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    h, owner = h[new], owner[new]
    return h, np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n_docs)))).astype(np.int64)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the ranges start .. start + size, one after the other."""
    total = int(sizes.sum())
    ends = np.cumsum(sizes)
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary array over the items of ``data`` between ``offsets``."""
    at = (offsets * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                 [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
