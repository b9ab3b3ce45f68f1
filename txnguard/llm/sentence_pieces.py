"""Encoding and decoding whole texts with a SentencePiece BPE vocabulary.

A prefix of a text has exactly one last token in its BPE encoding. It is the one
match of the vocabulary automaton ending there that the merges leave intact next
to the last token of the prefix before it. A table of these last tokens, filled
from left to right, gives a text's ids from its end backwards, in time that grows
with the text and not with the number of merges.

Merges never cross two neighbouring characters that no piece holds side by side,
so texts are cut there and each distinct part is encoded once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.arrays import ragged, text_bytes, text_slices
from txnguard.llm.tokens import vocabulary
from txnguard.session import ship_package
from txnguard.sources.tables import load_table

#: Distinct parts of texts, and pairs of tokens, that a task keeps between batches.
KEPT_PARTS, KEPT_PAIRS = 400_000, 400_000

#: How the vocabulary writes a blank.
BLANK = "▁"


class PieceBpe:
    """A SentencePiece BPE model without text normalisation and with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.end_id = model.eos_id()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        normal = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(size)]
        self.scores = {p: model.get_score(i) for i, p in enumerate(self.pieces) if normal[i]}
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError(f"{path}: characters outside the vocabulary need byte pieces")
        self.lengths = [len(p) for p in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if normal[i]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        # Neighbouring bytes at which a text can be cut: they belong to different
        # characters (the second is no continuation byte) and meet in no piece.
        self.apart = np.tile((np.arange(256) & 0xC0) != 0x80, (256, 1))
        for piece in self.scores:
            data = np.frombuffer(piece.replace(BLANK, " ").encode(), np.uint8)
            self.apart[data[:-1], data[1:]] = False
        bytes_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        texts = [self.pieces[i].replace(BLANK, " ").encode() if normal[i] else bytes_of.get(i, b"") for i in range(size)]
        texts[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.piece_at = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        self.is_byte = np.isin(np.arange(size), list(bytes_of))
        self.opens = np.array([normal[i] and p.startswith(BLANK) for i, p in enumerate(self.pieces)])
        self.silent = np.array([model.is_control(i) for i in range(size)])
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.pool, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _intact(self, left: int, right: int) -> bool:
        """Whether merging the characters of two tokens (left: -1 for none) gives just these tokens."""
        parts = list((self.pieces[left] if left >= 0 else "") + self.pieces[right])
        while len(parts) > 1:
            merged = [self.scores.get(a + b) for a, b in itertools.pairwise(parts)]
            best = max((s for s in merged if s is not None), default=None)
            if best is None:
                break
            k = merged.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts == [self.pieces[i] for i in (left, right) if i >= 0]

    def _encode_part(self, part: str) -> list[int]:
        """Ids of one part: the table of last tokens, read backwards."""
        last = [-1] * (len(part) + 1)  # stays -1 after a character that no piece holds
        pairs, lengths, size = self.pairs, self.lengths, len(self.pieces)
        for end, token in self.automaton.iter(part):
            if last[end + 1] < 0:
                before = last[end + 1 - lengths[token]]
                pair = before * size + token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._intact(before, token)
                if fits:
                    last[end + 1] = token
        ids, at = [], len(part)
        while at:
            token = last[at]
            if token < 0:
                ids.extend(self.byte_ids[b] for b in reversed(part[at - 1].encode()))
                at -= 1
            else:
                ids.append(token)
                at -= lengths[token]
        ids.reverse()
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null as empty), one after the other, and the texts' offsets."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.apart[data[:-1], data[1:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                      [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        slots = self._slots(parts.dictionary.to_pylist())[np.asarray(parts.indices)]
        sizes = self.at[slots + 1] - self.at[slots]
        total = np.concatenate(([0], np.cumsum(sizes)))
        return self.pool[ragged(self.at[slots], sizes)], total[np.searchsorted(bounds, offsets)]

    def _slots(self, parts: list[str]) -> np.ndarray:
        if len(self.slots) > KEPT_PARTS:
            self._forget()
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        new = [p for p in parts if p not in self.slots]
        ids = [self._encode_part(p.replace(" ", BLANK)) for p in new]
        self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
        self.pool = np.concatenate((self.pool, np.fromiter(itertools.chain.from_iterable(ids), np.int32)))
        self.at = np.concatenate((self.at, self.at[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)))
        return np.fromiter(map(self.slots.__getitem__, parts), np.int64, len(parts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the id lists between ``offsets``: pieces joined, without the
        blank that encoding puts first, and with U+FFFD for each stray byte."""
        sizes = (self.piece_at[1:] - self.piece_at[:-1])[ids]
        data = self.piece_bytes[ragged(self.piece_at[:-1][ids], sizes)]
        at = np.concatenate(([0], np.cumsum(sizes)))
        # The first token that shows: control tokens before it leave no text.
        shown = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        first = shown[np.searchsorted(shown, offsets[:-1])]
        dropped = at[first[(first < offsets[1:]) & np.append(self.opens[ids], False)[first]]]
        keep = np.ones(len(data), bool)
        keep[dropped] = False
        ends = at[offsets] - np.searchsorted(dropped, at[offsets])
        texts = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[keep]))])
        try:
            texts.validate(full=True)
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([_readable(t) for t in texts.cast(pa.large_binary()).to_pylist()], pa.string())


def _readable(data: bytes) -> str:
    """UTF-8 text in which every byte that belongs to no character is U+FFFD."""
    out, at = [], 0
    while at < len(data):
        try:
            out.append(data[at:].decode())
            break
        except UnicodeDecodeError as error:
            out.append(data[at:at + error.start].decode() + "�")
            at += error.start + 1
    return "".join(out)


_LOADED: dict[str, PieceBpe] = {}


def piece_bpe(path: str) -> PieceBpe:
    """The model at ``path``, loaded once in each Python worker."""
    if path not in _LOADED:
        _LOADED[path] = PieceBpe(path)
    return _LOADED[path]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Encode all texts with the model file ``model``, each closed by its end token.

    Returns doc_id and ids. A null or empty text is the end token alone; equal
    rows are encoded each; no documents give no rows. Control tokens written out
    in a text are ordinary text. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bpe = piece_bpe(model)
            ids, offsets = bpe.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], bpe.end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))],
                ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Decode lists of ids: returns doc_id, ids and text. A null list is empty,
    an empty one is an empty text, and control tokens leave no text."""
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("ids"), [])
            values = np.asarray(ids.flatten())
            offsets = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(ids), np.int64))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, piece_bpe(model).decode(values, offsets)],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and return both as digests."""
    model = vocabulary("piece_bpe_32k.model")
    return decode(encode(load_table(spark, data_dir, "documents"), model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
