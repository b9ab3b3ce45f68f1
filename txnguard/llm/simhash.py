"""SimHash fingerprints and the search for all near ones.

A text's terms are its pairs of neighbouring words. Each term's 64-bit hash
votes on every bit, for or against, with the weight 1 + log(its count). Texts
that share most terms differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.llm.arrays import LOWER, hash_spans, mix, text_bytes, text_slices, word_spans
from txnguard.session import ship_package, work_path
from txnguard.sources.tables import load_table

BITS = 64
#: Terms whose bits are unpacked at once.
_TERMS = 1 << 15
#: Documents whose id it divides are searched for.
SEARCHED = 20
RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint long, edited_fingerprint long, " \
         "near_edited double, near_next double, edge int, text string"


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; 0 for texts without words."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, doc = word_spans(data, offsets)
    word = hash_spans(data, starts, ends)
    following = np.where(np.append(doc[1:], -1) == doc, np.append(word[1:], word[:1]), np.uint64(0))
    single = np.bincount(doc, minlength=len(texts)) == 1
    keep = (following != 0) | single[doc]
    term, doc = mix(word * np.uint64(3) + following)[keep], doc[keep]
    order = np.lexsort((term, doc))
    term, doc = term[order], doc[order]
    first = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])))[:len(term)])
    # Whole numbers add up to the same total in any order.
    weight = np.rint(64 * (1 + np.log(np.diff(np.append(first, len(term))))))
    term, doc = term[first], doc[first]
    votes = np.zeros((len(texts), BITS))
    cuts = np.union1d(np.flatnonzero(np.diff(doc, prepend=-1)), np.arange(0, len(doc), _TERMS))
    for start, end in zip(cuts, np.append(cuts[1:], len(doc))):
        bits = np.unpackbits(term[start:end].view(np.uint8).reshape(-1, BITS // 8), axis=1, bitorder="little")
        votes[doc[start]] += weight[start:end] @ bits
    on = votes * 2 > np.bincount(doc, weight, len(texts))[:, None]
    return np.packbits(on, axis=1, bitorder="little").view(np.uint64).ravel()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the texts' term weights as the differing bits tell it, 0 to 1."""
    return np.clip(np.cos(np.pi * np.bitwise_count(a ^ b) / BITS), 0, 1)


def near_fingerprints(queries: DataFrame, all_rows: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query fingerprint and another one that differ in at most ``radius`` bits.

    Both inputs have a bigint column ``fingerprint``. The bits are dealt into
    2 * radius blocks. Pairs within the radius agree in some ``radius`` of the
    blocks, so one table per choice of blocks, keyed by their bits, holds every
    such pair. Equal fingerprints stand for their documents and are compared
    once: join the result to the documents for members. Returns fingerprint,
    near_fingerprint, distance; a fingerprint isn't paired with itself.
    """
    edges = np.linspace(0, BITS, 2 * radius + 1).astype(int)
    masks = []
    for blocks in combinations(range(2 * radius), radius):
        mask = sum((1 << int(edges[b + 1])) - (1 << int(edges[b])) for b in blocks)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def tables(df: DataFrame, name: str) -> DataFrame:
        return df.where("fingerprint IS NOT NULL").select(F.col("fingerprint").alias(name)).distinct().select(
            name, F.explode(F.array(*map(F.lit, masks))).alias("mask")) \
            .select(name, F.xxhash64("mask", F.col(name).bitwiseAND(F.col("mask"))).alias("key"))

    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near_fingerprint")))
    return tables(queries, "fingerprint").join(tables(all_rows, "near_fingerprint"), "key") \
        .where(F.col("fingerprint") != F.col("near_fingerprint")).where(distance <= radius) \
        .select("fingerprint", "near_fingerprint", distance.alias("distance")).distinct()


def _compare(doc_ids: list, texts: list[str], nexts: list[str], own: np.ndarray, after: np.ndarray) -> dict:
    """Compare texts with their edited forms and the next texts, whose fingerprints are ``own`` and ``after``."""
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, nexts)]
    changed = fingerprints(pa.array(edited, pa.large_string()))
    return {"doc_id": pa.array(doc_ids, pa.int64()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            "fingerprint": pa.array(own.view(np.int64)), "edited_fingerprint": pa.array(changed.view(np.int64)),
            "near_edited": pa.array(likeness(own, changed)), "near_next": pa.array(likeness(own, after))}


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a copy whose last quarter comes from the next document.

    Documents follow each other by doc_id, the first after the last. They are
    sorted in ranges; only each range's first and last document meet those of
    the neighbouring ranges. Null texts count as empty. Rows of equal doc_id
    follow each other by text. No documents give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, ids, texts, prints = [], [], [], np.zeros(0, np.uint64)
        for batch in text_slices(batches, limit=4 << 20):
            prints = np.append(prints, fingerprints(batch.column("text")))
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").to_pylist()
            edges = edges or [(ids[0], 0, texts[0])]
            rows = _compare(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
            n = len(ids) - 1
            yield pa.RecordBatch.from_pydict(
                rows | {"edge": pa.nulls(n, pa.int32()), "text": pa.nulls(n, pa.string())})
            ids, texts, prints = ids[-1:], texts[-1:], prints[-1:]
        if edges:
            edges.append((ids[0], 1, texts[0]))
            blank = {c: pa.nulls(2, t) for c, t in (
                ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.int64()),
                ("edited_fingerprint", pa.int64()), ("near_edited", pa.float64()), ("near_next", pa.float64()))}
            doc_id, edge, text = zip(*edges)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_id, pa.int64())} | blank | {
                "edge": pa.array(edge, pa.int32()), "text": pa.array(text, pa.string())})

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            yield pa.RecordBatch.from_pydict(_compare(
                *(c.to_pylist() for c in batch.columns), *map(fingerprints, batch.columns[1:])))

    path = work_path(spark, "fingerprints")
    docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(inside, RESULT) \
        .write.parquet(path)
    stored = spark.read.schema(RESULT).parquet(path)
    # Two rows a range: few, however many documents there are.
    by_id = Window.orderBy("doc_id", "edge")
    following = F.coalesce(F.lead("text").over(by_id), F.first("text").over(by_id))
    edges = stored.where("edge IS NOT NULL").select("doc_id", "text", following.alias("next"), "edge") \
        .where("edge = 1").drop("edge")
    columns = RESULT.split(", edge")[0]
    return stored.where("edge IS NULL").drop("edge", "text").unionByName(edges.mapInArrow(between, columns))


def with_near_documents(rows: DataFrame, radius: int = 3) -> DataFrame:
    """Add the search's result to rows of doc_id and fingerprint.

    ``class_id`` is the smallest doc_id with the same fingerprint. ``near_classes``
    lists, sorted, the other classes within ``radius`` bits; it is filled for the
    documents searched for, whose doc_id is divisible by 20, and null for the rest.
    It can't outgrow the number of fingerprints within the radius (43,744 for 3 bits).
    """
    searched = F.col("doc_id") % SEARCHED == 0
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"), F.bool_or(searched).alias("searched"))
    near = near_fingerprints(classes.where("searched"), classes, radius) \
        .join(classes.select(F.col("fingerprint").alias("near_fingerprint"), "class_id"), "near_fingerprint") \
        .groupBy("fingerprint").agg(F.array_sort(F.collect_list("class_id")).alias("near_classes"))
    found = classes.drop("searched").join(near, "fingerprint", "left")
    return rows.join(found, "fingerprint").withColumn(
        "near_classes", F.when(searched, F.coalesce("near_classes", F.array().cast("array<long>"))))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents, show how an edit and another text change the bits,
    and search all of them for near ones of every twentieth."""
    return with_near_documents(fingerprint_edits(load_table(spark, data_dir, "documents"))).withColumns(
        {c: F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("fingerprint", "edited_fingerprint")})
