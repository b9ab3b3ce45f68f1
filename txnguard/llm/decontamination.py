"""Finding benchmark passages in training documents with spaced seeds.

A seed looks at some words of a short stretch and ignores the others, so a
changed word in an ignored place does no harm. Documents and benchmark items
that agree in a seed are compared word by word around it. They overlap if 13
words in a row agree in at least 11 places. Of a shorter item a document must
hold the whole: with one changed word at most from 10 words on, else unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.arrays import LOWER, binary_column, hash_spans, mix, text_bytes, text_slices, word_spans
from txnguard.session import ship_package
from txnguard.sources.tables import load_table

#: 1: the word counts, 0: it is ignored. In any 13 words with two changed ones, and in any 10 with one, one of the
#: first two finds a place that fits. The last is for items too short for them.
SEEDS = ("11101011", "110100111", "11111")
WINDOW, CHANGED = 13, 2
_SLOTS = 24
_AROUND = WINDOW - 1
_WORD = np.dtype("<u4")


def _seeds(column: pa.Array, items: bool = False) -> tuple[np.ndarray, ...]:
    """Words (32-bit hashes) of all texts with 0 between and around the texts, and for
    each seed and place: its hash, the place and the text's number. Of benchmark
    ``items`` only the short ones have the last seed."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, doc = word_spans(data, offsets)
    place = np.arange(len(doc)) + (doc + 1) * _AROUND * 2
    words = np.zeros((len(column) + 1) * _AROUND * 2 + len(doc), np.uint64)
    words[place] = hash_spans(data, starts, ends) | np.uint64(1)
    short = np.bincount(doc, minlength=len(column))[doc] < len(SEEDS[0])
    hashes, places, docs = [], [], []
    for number, seed in enumerate(SEEDS):
        fits = words[place + len(seed) - 1] != 0
        if items and seed == SEEDS[-1]:
            fits &= short
        at, h = place[fits], np.full(int(fits.sum()), number, np.uint64)
        for k in (k for k, used in enumerate(seed) if used == "1"):
            h = mix(h * np.uint64(31) + words[at + k])
        hashes.append(h)
        places.append(at)
        docs.append(doc[fits])
    return (words & np.uint64(0xFFFFFFFF)).astype(_WORD), *map(np.concatenate, (hashes, places, docs))


def _rows(ids: pa.Array, words: np.ndarray, h: np.ndarray, place: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """Seeds with the words around them."""
    width = max(map(len, SEEDS)) + 2 * _AROUND
    padded = np.append(words, np.zeros(width, _WORD))
    near = padded[(place - _AROUND)[:, None] + np.arange(width)]
    return pa.RecordBatch.from_arrays(
        [pa.array(h.view(np.int64)), ids.take(pa.array(doc)), binary_column(near.ravel(), np.arange(len(h) + 1) * width)],
        ["seed", "id", "near"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold a passage of a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    doc_id, item_ids (sorted) and matched (most agreeing words among 13 in a
    row), one row for each such doc_id. Words are compared without regard to
    ASCII case. Null and empty texts, items of fewer than 5 words (everyday
    phrases, which clean documents hold too) and rows without doc_id match
    nothing; repeated rows and items change nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _rows(batch.column("id"), *_seeds(batch.column("text"), items=True))

    seeds = benchmark.select(F.col("item_id").cast("long").alias("id"), "text") \
        .mapInArrow(of_items, "seed long, id long, near binary")
    # One bit for each value of 24 bits of a seed: 2 MB, however large the benchmark is.
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - _SLOTS).cast("int").alias("slot")).distinct().toArrow()
    bits = np.zeros(1 << _SLOTS, bool)
    bits[np.asarray(slots["slot"])] = True
    possible = spark.sparkContext.broadcast(np.packbits(bits))

    def of_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(possible.value).view(bool)
        for batch in text_slices(batches):
            words, h, place, doc = _seeds(batch.column("text"))
            hit = known[h >> np.uint64(64 - _SLOTS)]
            yield _rows(batch.column("id"), words, h[hit], place[hit], doc[hit])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), _WORD).reshape(batch.num_rows, -1)
                    for c in ("near", "item_near"))
            same = np.cumsum(np.pad((a == b) & (a != 0), ((0, 0), (1, 0))), axis=1)
            matched = (same[:, WINDOW:] - same[:, :-WINDOW]).max(axis=1, initial=0)
            # Around a place in a shorter item lies all of it.
            size = (b != 0).sum(axis=1)
            keep = pa.array(matched >= np.where(size < WINDOW, size - (size >= 10), WINDOW - CHANGED))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(matched, pa.int32())],
                ["doc_id", "item_id", "matched"]).filter(keep)

    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text") \
        .mapInArrow(of_docs, "seed long, id long, near binary").withColumnRenamed("id", "doc_id")
    items = seeds.select("seed", F.col("id").alias("item_id"), F.col("near").alias("item_near")).distinct()
    return found.join(items, "seed").select("doc_id", "near", "item_id", "item_near") \
        .mapInArrow(compare, "doc_id long, item_id long, matched int") \
        .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched")) \
        .groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"), F.max("matched").alias("matched"))


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark."""
    return find_leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")) \
        .withColumn("contaminated", F.lit(True))
