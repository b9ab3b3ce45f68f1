"""Token ids of whole texts from a public byte-level BPE vocabulary file."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.llm.arrays import ragged, text_bytes

#: Distinct words whose ids a task keeps between batches.
KEPT_WORDS = 600_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """Whole-text encoding that asks the tokenizer for each distinct word once.

    Byte-level BPE merges only inside the pieces of its split pattern, and such
    a piece always begins at a single blank before a visible character, and at
    ASCII punctuation after an ASCII letter. Texts are cut there, the distinct
    parts are encoded, and their ids are put back in order, which gives exactly
    the ids of the whole text. Characters that may begin or end a special token
    or a Unicode white space never mark a cut.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.blank, self.visible = np.zeros(256, bool), np.zeros(256, bool)
        self.blank[[9, 10, 13, 32]] = True
        self.visible[0x21:0x7F] = self.visible[0xC3:0xE1] = self.visible[0xE4:0xF5] = True
        self.letter = np.zeros(256, bool)
        self.letter[65:91] = self.letter[97:123] = True
        self.mark = np.zeros(256, bool)
        self.mark[0x21:0x7F] = True
        self.mark[48:58] = self.mark[65:91] = self.mark[97:123] = False
        self.visible[list(b"<")] = self.mark[list(b"'<>|")] = False
        for token in self.tokenizer.get_added_tokens_decoder().values():
            text = np.frombuffer(b"." + token.content.encode(), np.uint8)
            if token.content[0] != "<" or token.lstrip or token.rstrip or self._cuts(text)[1:-1].any():
                raise ValueError(f"special token {token.content!r} can be split by the word cuts")
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.pool, self.at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = self.blank[data[:-1]] & self.visible[data[1:]]
        cut[1:-1] |= self.letter[data[:-1]] & self.mark[data[1:]]
        return cut

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null as empty), one after the other, and the texts' offsets."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = self._cuts(data)
        cut[np.maximum(offsets[1:] - 1, 0)] = False  # a text's last blank has nothing after it
        cut[offsets] = True
        bounds = np.flatnonzero(cut).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                      [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        slots = self._slots(words.dictionary.to_pylist())[np.asarray(words.indices)]
        sizes = self.at[slots + 1] - self.at[slots]
        total = np.concatenate(([0], np.cumsum(sizes)))
        return self.pool[ragged(self.at[slots], sizes)], total[np.searchsorted(bounds, offsets)]

    def _slots(self, words: list[str]) -> np.ndarray:
        if len(self.slots) > KEPT_WORDS:
            self._forget()
        new = [w for w in words if w not in self.slots]
        pools, sizes = [self.pool], []
        for k in range(0, len(new), 4_000):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(new[k:k + 4_000], add_special_tokens=False)]
            sizes += map(len, ids)
            pools.append(np.fromiter(itertools.chain.from_iterable(ids), np.uint32))
        self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
        self.pool = np.concatenate(pools)
        self.at = np.concatenate((self.at, self.at[-1] + np.cumsum(sizes, dtype=np.int64)))
        return np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))


_LOADED: dict[str, ByteBpe] = {}


def byte_bpe(path: str) -> ByteBpe:
    """The encoder for ``path``, loaded once in each Python worker."""
    if path not in _LOADED:
        _LOADED[path] = ByteBpe(path)
    return _LOADED[path]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document."""
    return (np.insert(ids, offsets[1:], end_id).astype(np.uint32),
            offsets + np.arange(len(offsets)))


def partition_bases(df: DataFrame, part: str, tokens: str) -> DataFrame:
    """Tokens before each partition: one row a partition, so it may be broadcast."""
    totals = df.groupBy(part).agg(F.sum(tokens).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("base"))
