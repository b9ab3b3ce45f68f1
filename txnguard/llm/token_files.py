"""Compressed token files: whole documents' ids in ascending doc_id order.

A frame is one binary value of a Parquet table, readable on its own:

    "TIDF", then little-endian int64: documents, blocks, vocabulary size
    per document: doc_id and its number of ids (int64 each)
    per block: ids, payload bytes and the CRC-32 of its ids (int64 each)
    the blocks' payloads (see range_coder)

Parquet carries the frames so that Spark writes and reads them on any storage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.arrays import text_slices
from txnguard.llm.range_coder import decode_blocks, encode_blocks
from txnguard.llm.tokens import byte_bpe, partition_bases, vocabulary, with_end
from txnguard.session import ship_package, work_path
from txnguard.sources.tables import load_table

MAGIC = b"TIDF"
#: Stands for a null doc_id.
NO_ID = -(1 << 63)


def write_frame(doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, size: int) -> bytes:
    """Code the documents' ids (each below ``size``) as one frame."""
    payloads, counts = encode_blocks(ids, size)
    sums = [zlib.crc32(ids[e - n:e].astype("<u4").tobytes()) for e, n in zip(np.cumsum(counts), counts)]
    table = np.array([counts, [len(p) for p in payloads], sums], "<i8").T
    return b"".join((MAGIC, np.array([len(doc_ids), len(payloads), size], "<i8").tobytes(),
                     np.array([doc_ids, np.diff(offsets)], "<i8").T.tobytes(), table.tobytes(), *payloads))


def read_frames(frames: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Doc_ids, ids and offsets of each frame; a damaged block raises ValueError."""
    heads, payloads, tables = [], [], []
    for frame in frames:
        if frame[:4] != MAGIC:
            raise ValueError("not a token frame")
        n_docs, n_blocks, size = np.frombuffer(frame, "<i8", 3, 4)
        docs = np.frombuffer(frame, "<i8", 2 * n_docs, 28).reshape(-1, 2)
        table = np.frombuffer(frame, "<i8", 3 * n_blocks, 28 + 16 * n_docs).reshape(-1, 3)
        ends = 28 + 16 * n_docs + 24 * n_blocks + np.cumsum(table[:, 1])
        payloads += [frame[e - n:e] for e, n in zip(ends, table[:, 1])]
        tables.append(table)
        heads.append((docs, int(size)))
    if len({size for _, size in heads}) > 1:
        raise ValueError("frames of different vocabularies")
    blocks = np.concatenate(tables)
    ids = decode_blocks(payloads, blocks[:, 0], heads[0][1])
    for end, (n, _, crc) in zip(np.cumsum(blocks[:, 0]), blocks):
        if zlib.crc32(ids[end - n:end].astype("<u4").tobytes()) != crc:
            raise ValueError("a token block is damaged")
    done = 0
    for docs, _ in heads:
        offsets = np.concatenate(([0], np.cumsum(docs[:, 1])))
        yield docs[:, 0], ids[done:done + offsets[-1]], offsets
        done += int(offsets[-1])


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode all texts (null as empty), append ``end_id`` to each, and write
    frames in ascending doc_id order to the new folder ``path``. Rows of equal
    doc_id stay separate documents; no documents give an empty table."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(text_slices(batches, limit=8 << 20)):
            bpe = byte_bpe(tokenizer)
            ids, offsets = with_end(*bpe.encode(batch.column("text")), end_id)
            frame = write_frame(np.asarray(batch.column("doc_id").fill_null(NO_ID)), ids, offsets, bpe.tokenizer.get_vocab_size())
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([number]), pa.array([done]), pa.array([len(ids)]), pa.array([frame])],
                ["shard", "number", "start_in_shard", "n_tokens", "frame"])
            done += len(ids)

    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").mapInArrow(
            encode, "shard long, number long, start_in_shard long, n_tokens long, frame binary") \
        .write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit)."""
    ship_package(spark)
    frames = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "frame", 6 << 20):
            starts = batch.column("start").to_pylist()
            for start, (doc_ids, ids, offsets) in zip(starts, read_frames(batch.column("frame").to_pylist())):
                data = ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(offsets[:-1] + start), pa.array(np.diff(offsets)),
                     pa.array([data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    bases = partition_bases(frames.select("shard", "n_tokens"), "shard", "n_tokens")
    return frames.join(F.broadcast(bases), "shard") \
        .select((F.col("base") + F.col("start_in_shard")).alias("start"), "frame") \
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to token files and describe what they hold."""
    path = work_path(spark, "token-files")
    write_tokens(load_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
