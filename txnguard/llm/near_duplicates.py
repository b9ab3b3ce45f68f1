"""Exact Jaccard join of documents on word n-grams by T-occurrence search.

Two sets of sizes p and q reach a similarity s only if they share at least
T = ceil(s / (1 + s) * (p + q)) n-grams. n-grams are ordered the same way for
all documents: rare ones by hash, then those that many documents share. Inverted
lists are kept for each set's first size - ceil(s * size) + m n-grams alone: two
sets that reach T must meet in m of these short lists. Merging them thus leaves
few candidates. The long lists are never merged; as in DivideSkip, a candidate's
other n-grams are looked up by binary search in its sorted set.

Groups of near copies would turn into all their pairs. So each document is first
compared with one partner, the one that heads most of its short lists. That
joins most groups, and afterwards only documents of different groups are paired.
Links inside a group can't change it, so none that matters is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.arrays import (
    LOWER, binary_column, hash_spans, mix, ragged, shingle_hashes, text_bytes, text_slices, word_spans)
from txnguard.llm.components import components, stored
from txnguard.session import ship_package
from txnguard.sources.tables import load_table

#: An n-gram is common if so many documents have it, and in a larger table one in so many of them.
COMMON, ONE_IN = 5, 2000
#: Short lists that two documents must share: one, and one more for so many n-grams of the smaller.
SPREAD = 25


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, doc = word_spans(data, offsets)
    return shingle_hashes(hash_spans(data, starts, ends), doc, len(column), size)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the n-grams that at least COMMON documents and one in ONE_IN
    of all have: at most ONE_IN times a document's size, however many documents there are."""
    least = max(COMMON, docs.count() / ONE_IN)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            h, n = np.unique(_sets(batch.column("text"), size)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["shingle", "n"])

    found = docs.select("text").mapInArrow(hashes, "shingle long, n long") \
        .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").toArrow()
    return np.sort(np.asarray(found["shingle"]).astype(np.int64).view(np.uint64))


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Binary search of each value in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def short_lists(docs: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (a 128-bit hash of the set) and first
    (the n-grams that get inverted lists) of every document."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_shingles(docs, size))
    part, whole = similarity

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            h, offsets = _sets(batch.column("text"), size)
            n = np.diff(offsets)
            order = np.lexsort((h, _is_in(h, common.value), np.repeat(np.arange(len(n)), n)))
            listed = np.where(n > 0, np.minimum(n - -(-n * part // whole) + 1 + n // SPREAD, n), 0)
            first = h[order][ragged(offsets[:-1], listed)]
            ids = [np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)]
            if len(h):
                ids[0][n > 0] = np.add.reduceat(mix(h), offsets[:-1][n > 0])
                ids[1][n > 0] = np.add.reduceat(mix(h ^ ids[0].repeat(n)), offsets[:-1][n > 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *(pa.array(x.view(np.int64)) for x in ids),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(listed))), pa.int32()),
                                          pa.array(first.view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "first"])

    return stored(docs.mapInArrow(
        build, "doc_id long, n_shingles long, set_a long, set_b long, first array<long>"), "shingle-lists")


def _with_heads(postings: DataFrame) -> DataFrame:
    """Postings of the lists that have several documents, with the smallest doc_id of each list."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_lists(batches):
            shingle, doc = (np.asarray(batch.column(c)) for c in ("shingle", "doc_id"))
            begins = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            sizes = np.diff(np.append(begins, len(shingle)))
            several = pa.array(np.repeat(sizes > 1, sizes))
            heads = pa.array(np.repeat(np.minimum.reduceat(doc, begins), sizes))
            yield pa.RecordBatch.from_arrays([*batch.columns, heads], [*batch.schema.names, "head"]).filter(several)

    return postings.repartition("shingle").sortWithinPartitions("shingle") \
        .mapInArrow(join, "shingle long, doc_id long, n_shingles int, head long")


def whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by shingle where a list ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle = np.asarray(batch.column("shingle"))
        cut = int(np.searchsorted(shingle, shingle[-1]))  # the last list may go on
        if cut or (held and held[-1].column("shingle")[-1].as_py() != shingle[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def _candidates(lists: DataFrame, part: int, whole: int) -> DataFrame:
    """Pairs of different groups that meet in enough short lists and have fitting sizes."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_lists(batches):
            yield from of_lists(batch)

    def of_lists(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle, doc, size, group = (np.asarray(batch.column(c)) for c in ("shingle", "doc_id", "n_shingles", "component"))
        begins = np.append(np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])), len(shingle))
        end = np.repeat(begins[1:], np.diff(begins))
        # Sizes ascend in a list, so a row's partners are the rows behind it up to size / similarity.
        order = np.lexsort((size, shingle))
        doc, size, group = doc[order], size[order], group[order]
        key = np.cumsum(np.append(True, shingle[1:] != shingle[:-1])).astype(np.float64) * 2.0**32
        stop = np.minimum(np.searchsorted(key + size, key + size * whole // part, "right"), end)
        at = np.arange(len(doc))
        # Rows whose partners are all in their own group are passed over without pairing them.
        change = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
        mixed = change[np.searchsorted(change, at, "right").clip(max=len(change) - 1)] < stop
        rows = at[mixed]
        sizes = stop[rows] - rows - 1
        blocks = np.cumsum(sizes) // 1_000_000
        for block in np.unique(blocks):
            some = rows[blocks == block]
            a = np.repeat(some, stop[some] - some - 1)
            b = ragged(some + 1, stop[some] - some - 1)
            different = group[a] != group[b]
            need, a, b = size[a[different]] // SPREAD + 1, doc[a[different]], doc[b[different]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(need, pa.int32())], ["a", "b", "need"])

    return lists.repartition("shingle").sortWithinPartitions("shingle") \
        .select("shingle", "doc_id", "n_shingles", "component").mapInArrow(pairs, "a long, b long, need int") \
        .groupBy("a", "b").agg(F.count("*").alias("n"), F.first("need").alias("need")).where("n >= need").select("a", "b")


def _sets_of(docs: DataFrame, pairs: DataFrame, end: str, name: str, size: int) -> DataFrame:
    """Sorted sets of the documents at one end of the pairs, and of few others.

    They are told by a table of 2 ** 24 bits (2 MB, however many ids there are),
    so that most texts without a partner are neither hashed nor shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24)).cast("int").alias("slot")
    wanted = np.zeros(1 << 24, bool)
    wanted[np.asarray(pairs.select(F.col(end).alias("doc_id")).select(slot).distinct().toArrow()["slot"])] = True
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(bits.value).view(bool)
        for batch in text_slices(batches):
            batch = batch.filter(pa.array(known[np.asarray(batch.column("slot"))]))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), binary_column(*_sets(batch.column("text"), size))], [end, name])

    return docs.select("doc_id", "text", slot).mapInArrow(build, f"{end} long, {name} binary")


def _verify(pairs: DataFrame, docs: DataFrame, size: int, part: int, whole: int) -> DataFrame:
    """The pairs (a, b) that reach the required overlap."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = int(_is_in(x, y).sum()) if len(x) < len(y) else int(_is_in(y, x).sum())
                keep.append(whole * both >= part * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(_sets_of(docs, pairs, "a", "x", size), "a").join(_sets_of(docs, pairs, "b", "y", size), "b") \
        .select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """Groups of documents that links of at least the given Jaccard similarity connect.

    ``similarity`` is a fraction, so that no rounding decides. Words are runs
    without ASCII white space, A-Z lower-cased. Returns doc_id, n_shingles
    (different n-grams of ``size`` words; a shorter text is one) and
    component_id (the smallest doc_id that links can reach). Null texts and
    those without words have no n-grams and link with nothing. Rows of equal
    doc_id are taken for copies of one document; those without doc_id belong to
    the group of an equal text, if any.
    """
    part, whole = similarity
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    own = short_lists(docs, size, similarity)
    # Equal sets are one: the smallest doc_id stands for all of them.
    sets = own.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    postings = own.join(sets.select(F.col("id").alias("doc_id")), "doc_id") \
        .select(F.explode("first").alias("shingle"), "doc_id", F.col("n_shingles").cast("int"))
    lists = stored(_with_heads(postings), "short-lists")
    partner = lists.where("head < doc_id").groupBy("doc_id", "head", "n_shingles").count() \
        .where(F.col("count") * SPREAD * whole > F.col("n_shingles") * part) \
        .groupBy("doc_id").agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("b"))
    partner = stored(partner.select(F.col("doc_id").alias("a"), "b"), "partners")
    first = stored(_verify(partner, docs, size, part, whole), "first-links")
    groups = components(first)
    grouped = lists.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("shingle", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    more = stored(_candidates(grouped, part, whole).join(partner, ["a", "b"], "left_anti"), "candidates")
    final = components(first.unionByName(_verify(more, docs, size, part, whole)))
    same = sets.join(final, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return own.select("doc_id", "n_shingles", "set_a", "set_b").join(same, ["set_a", "set_b"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 % of their four-word shingles."""
    return near_duplicates(load_table(spark, data_dir, "documents"), 4, (85, 100))
