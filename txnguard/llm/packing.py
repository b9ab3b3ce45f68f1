"""Packing documents into fixed token windows by concatenating and cutting.

Pass one encodes every text and stores its ids with their running offset inside
the task's partition. The partitions' token totals, summed in order, turn these
into offsets over the whole corpus. Pass two cuts the one long token line every
``window`` ids: windows that lie inside a batch are finished there, and the two
edges of each batch become boundary records, which are joined by window number.
Nothing but those edges and the totals is shuffled, and only the last window
needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.arrays import binary_column, ragged, text_slices
from txnguard.llm.tokens import byte_bpe, partition_bases, vocabulary, with_end
from txnguard.session import ship_package, work_path
from txnguard.sources.tables import load_table

TOKENS = "doc_id long, part int, start_in_part long, n_tokens long, ids binary"
PIECE = "struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>"
WINDOWS = f"sequence_id long, first long, ids binary, pieces array<{PIECE}>"


def store_tokens(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode all texts (null as empty), close each with ``end_id`` and store the
    ids (little-endian unsigned 32-bit) in the shared folder, in input order."""
    spark = docs.sparkSession
    ship_package(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, limit=2 << 20):
            ids, offsets = with_end(*byte_bpe(tokenizer).encode(batch.column("text")), end_id)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(batch.num_rows, part, np.int32)),
                pa.array(offsets[:-1] + done), pa.array(np.diff(offsets)), binary_column(ids, offsets)],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            done += int(offsets[-1])

    path = work_path(spark, "packing-tokens")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKENS) \
        .write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _cut(window: int, whole: bool):
    """Cut batches of (doc_id, start, n_tokens, ids) into the windows they fill
    (``whole``) or into the boundary records at their edges."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids", 32 << 20):
            start, size = (np.asarray(batch.column(c)) for c in ("start", "n_tokens"))
            order = np.argsort(start)
            batch, start, size = batch.take(pa.array(order)), start[order], size[order]
            doc = np.asarray(batch.column("doc_id").fill_null(-1))
            column = batch.column("ids").cast(pa.large_binary())
            at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            ids = np.frombuffer(column.buffers()[2], np.uint32, (at[-1] - at[0]) // 4, at[0])
            # A run is a part of the token line without a gap.
            new_run = np.concatenate(([True], start[1:] != start[:-1] + size[:-1]))
            run_of = np.cumsum(new_run) - 1
            run_start = start[new_run]
            run_end = np.concatenate(((start + size)[:-1][new_run[1:]], [start[-1] + size[-1]]))
            n_windows = (start + size - 1) // window - start // window + 1
            row = np.repeat(np.arange(len(doc)), n_windows)
            number = ragged(start // window, n_windows)
            low = np.maximum(number * window, start[row])
            high = np.minimum((number + 1) * window, start[row] + size[row])
            full = (number * window >= run_start[run_of[row]]) & ((number + 1) * window <= run_end[run_of[row]])
            keep = full if whole else ~full
            row, number, low, high = row[keep], number[keep], low[keep], high[keep]
            if not len(row):
                continue
            begins = np.concatenate(([True], (number[1:] != number[:-1]) | (run_of[row[1:]] != run_of[row[:-1]])))
            lists = np.append(np.flatnonzero(begins), len(row))
            position = np.cumsum(size) - size
            taken = ids[ragged(position[row] + low - start[row], high - low)]
            pieces = pa.StructArray.from_arrays(
                [pa.array(doc[row], mask=np.asarray(batch.column("doc_id").is_null())[row]),
                 pa.array(low - start[row]), pa.array(high - low),
                 pa.array(low - number * window), pa.array(size[row])],
                ["doc_id", "start", "length", "offset", "doc_tokens"])
            ends = np.concatenate(([0], np.cumsum(high - low)))[lists]
            yield pa.RecordBatch.from_arrays([
                pa.array(number[begins]), pa.array((low - number * window)[begins]), binary_column(taken, ends),
                pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pieces)],
                ["sequence_id", "first", "ids", "pieces"])

    return cut


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, pad_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Returns sequence_id, n_tokens (without padding), ids (``window``
    little-endian unsigned 32-bit ids) and pieces: for each document part its
    doc_id, start in the document, length, offset in the sequence and the
    document's token count. A null or empty text is its end token alone; equal
    rows are packed each; no documents give no sequences. Other columns of
    ``docs`` are ignored.
    """
    stored = store_tokens(docs, tokenizer, end_id)
    bases = partition_bases(stored.select("part", "n_tokens"), "part", "n_tokens")
    line = stored.join(F.broadcast(bases), "part") \
        .select("doc_id", (F.col("start_in_part") + F.col("base")).alias("start"), "n_tokens", "ids")
    inside = line.mapInArrow(_cut(window, True), WINDOWS)
    edges = line.mapInArrow(_cut(window, False), WINDOWS).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "ids", "pieces"))).alias("parts"))
    joined = edges.select(
        "sequence_id",
        F.expr("aggregate(parts, X'', (done, part) -> concat(done, part.ids))").alias("ids"),
        F.expr("flatten(transform(parts, part -> part.pieces))").alias("pieces"))
    pad = pad_id.to_bytes(4, "little").hex()
    return inside.select("sequence_id", "ids", "pieces").unionByName(joined).select(
        "sequence_id", (F.octet_length("ids") / 4).cast("int").alias("n_tokens"),
        F.expr(f"rpad(ids, {4 * window}, X'{pad}')").alias("ids"), "pieces")


def piece_table(sequences: DataFrame) -> DataFrame:
    """One row per document part of packed sequences, with the checksum of its
    ids as they stand in the sequence."""
    part = "struct(p.doc_id, p.start, p.length, " \
           "crc32(substring(ids, cast(4 * p.offset + 1 as int), cast(4 * p.length as int))) AS ids_crc32, " \
           "p.doc_tokens, sequence_id, p.offset)"
    return sequences.select(F.expr(f"inline(transform(pieces, p -> {part}))"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and list their pieces."""
    return piece_table(pack(load_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json")))
