"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of integer vectors. Most are bounded without being
computed. Each vector is rotated into a space of ``BITS`` times its dimensions,
and the signs there are its code. With it are stored the alignment of the vector
with its code and the length of what the code leaves over. An anchor, rotated and
rounded to ``PLANES`` bits, meets a code by counting common bits, which gives its
product with the code up to a known rounding error. The rest of the score is the
product of two left-over vectors, at most the product of their lengths
(Cauchy-Schwarz). Only rows whose interval reaches into what an anchor still
looks for are scored, as integers, so no row is lost.

Anchors are taken in blocks of bounded size. A block is sent to all tasks, each
of which reads its rows once and returns its best few per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.llm.components import stored
from txnguard.session import ship_package

#: Code bits per dimension, and bits that an anchor's components are rounded to.
BITS, PLANES = 4, 6

#: Requests (an anchor and a score range) that are sent to the tasks at once.
BLOCK = 50_000

#: Anchors compared with a batch of rows at once.
TILE = 64

INDEX = "vec_id long, label int, values array<long>, code binary, slope double, reach double, rest double"
FOUND = "anchor_id long, number int, vec_id long, score long"


def _rows(column: pa.Array, dtype=np.int64) -> np.ndarray:
    return np.asarray(column.flatten()).astype(dtype, copy=False).reshape(len(column), -1)


def _coded(rotation: np.ndarray):
    """Add to (vec_id, label, values) the code and what bounds its products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _rows(batch.column("values"), np.float64)
            positive = values @ rotation.T >= 0
            bits = np.packbits(positive, axis=1, bitorder="little")
            code = np.where(positive, 1.0, -1.0) @ rotation / np.sqrt(len(rotation))
            square = (code ** 2).sum(1)
            slope = (values * code).sum(1) / square
            rest = np.sqrt(((values - slope[:, None] * code) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "values")), pa.array(map(bytes, bits), pa.binary()),
                 pa.array(slope), pa.array(1 / np.sqrt(square)), pa.array(rest)],
                ["vec_id", "label", "values", "code", "slope", "reach", "rest"])

    return run


class _Anchors:
    """Anchors with their rotated, rounded components as bit planes."""

    def __init__(self, values: np.ndarray, rotation: np.ndarray):
        turned = values @ rotation.T
        low = turned.min(1, keepdims=True)
        self.step = np.maximum((turned.max(1, keepdims=True) - low) / (2 ** PLANES - 1), 1e-300)
        rounded = np.rint((turned - low) / self.step)
        near = low + self.step * rounded
        self.low, self.total, self.root = low[:, 0], near.sum(1), np.sqrt(len(rotation))
        self.error = np.minimum(np.abs(turned - near).sum(1) / self.root, np.sqrt(((turned - near) ** 2).sum(1)))
        self.square = (values.astype(float) ** 2).sum(1)
        planes = (rounded.astype(np.uint8)[:, None] >> np.arange(PLANES, dtype=np.uint8)[:, None]) & 1
        self.planes = np.packbits(planes, axis=2, bitorder="little").view(np.uint64)

    def bounds(self, tile: slice, code: np.ndarray, ones: np.ndarray, slope: np.ndarray, reach: np.ndarray,
               rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each row with each anchor of ``tile``."""
        common = np.zeros((len(code), len(self.low[tile])), np.int32)
        for plane in range(PLANES):
            for word in range(code.shape[1]):
                both = np.bitwise_count(code[:, word, None] & self.planes[None, tile, plane, word])
                common += both.astype(np.int32) << plane
        product = (2 * (ones[:, None] * self.low[tile] + common * self.step[tile, 0]) - self.total[tile]) / self.root
        error = self.error[tile]
        along = np.maximum(np.abs(product) - error, 0) * reach[:, None]
        width = np.abs(slope)[:, None] * error + rest[:, None] * np.sqrt(np.maximum(self.square[tile] - along ** 2, 0))
        centre = slope[:, None] * product
        width += 1e-6 * (np.abs(centre) + width) + 1e-6  # more than floating-point error
        return centre - width, centre + width


def _search(requests: pa.Table, rotation: np.ndarray, same_label: bool, count: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best ``count`` of these rows for each request: highest scores first, ties by vec_id.

    ``requests`` is ordered by anchor and holds anchor_id, label, values, number,
    and the least and most that a hundred times the score may be."""
    anchor_ids, label, number, least, most = (
        np.asarray(requests[c].combine_chunks()) for c in ("anchor_id", "label", "number", "least", "most"))
    first = np.flatnonzero(np.concatenate(([True], anchor_ids[1:] != anchor_ids[:-1])))
    last = np.append(first[1:], len(anchor_ids))
    values = _rows(requests["values"].combine_chunks())[first]
    anchors = _Anchors(values, rotation)
    needed, allowed = least / 100, np.maximum.reduceat(most, first) / 100
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(anchor_ids)
    for batch in batches:
        ids, labels, rows = np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), _rows(batch.column("values"))
        code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint64).reshape(len(ids), -1)
        facts = [np.asarray(batch.column(c)) for c in ("slope", "reach", "rest")]
        ones = np.bitwise_count(code).sum(1, dtype=np.int32)
        for start in range(0, len(first), TILE):
            tile = slice(start, start + TILE)
            low, high = anchors.bounds(tile, code, ones, *facts)
            own = labels[:, None] == label[first[tile]]
            wanted = (own if same_label else ~own) & (ids[:, None] != anchor_ids[first[tile]]) \
                & (high >= np.minimum.reduceat(needed, first)[tile]) & (low <= allowed[tile])
            for anchor in np.flatnonzero(wanted.any(0)) + start:
                at = np.flatnonzero(wanted[:, anchor - start])
                scores = rows[at] @ values[anchor]
                for request in range(first[anchor], last[anchor]):
                    fits = (100 * scores >= least[request]) & (100 * scores <= most[request]) & (scores >= needed[request])
                    found = [np.concatenate(pair) for pair in zip(best[request], (ids[at][fits], scores[fits]))]
                    order = np.lexsort((found[0], -found[1]))[:count]
                    best[request] = found[0][order], found[1][order]
                    if len(order) == count:
                        needed[request] = max(needed[request], found[1][order[-1]])
    sizes = [len(ids) for ids, _ in best]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(anchor_ids, sizes)), pa.array(np.repeat(number, sizes)),
         *(pa.array(np.concatenate(part)) for part in zip(*best))], ["anchor_id", "number", "vec_id", "score"])


def _best_rows(index: DataFrame, requests: DataFrame, rotation: np.ndarray, same_label: bool, count: int) -> DataFrame:
    """The best ``count`` rows of ``index`` for each request, with their rank from 1."""
    blocks = max(1, -(-requests.count() // BLOCK))
    found = index.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        chosen = requests.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block) \
            .orderBy("anchor_id", "number").toArrow()
        if chosen.num_rows:
            sent = index.sparkSession.sparkContext.broadcast(chosen)

            def run(batches, sent=sent):
                return _search(sent.value, rotation, same_label, count, batches)

            found = found.unionByName(index.mapInArrow(run, FOUND))
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
         least: int = 30, most: int = 90) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has vec_id, embedding and label. A score is the inner product of
    floor(scale * component). An anchor's positives are the ``positives`` other
    rows of its label that score highest; for each, the ``negatives`` rows of
    other labels are returned that score highest between ``least`` and ``most``
    percent of the positive's score. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null vec_id, label, vector or component, or one
    that is not finite, take no part; shorter vectors end in zeros. Of anchors
    that share a vec_id the smallest row counts; other repeated rows are returned
    each. Anchors without positives or negatives, and empty tables, give no rows.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), is_anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"))
    size = max(rows.agg(F.max(F.size("values"))).first()[0] or 0, 1)
    rows = rows.withColumn("values", F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("values"))))
    width = -(-size * BITS // 64) * 64
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(width, size)))[0]
    index = stored(rows.select("vec_id", "label", "values").mapInArrow(_coded(rotation), INDEX), "vector-codes")
    anchors = stored(rows.where("is_anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "values")).alias("row")).select("anchor_id", "row.*"), "anchors")
    limits = np.iinfo(np.int64)
    every = anchors.select("*", F.lit(0).alias("number"), F.lit(limits.min).alias("least"), F.lit(limits.max).alias("most"))
    pairs = stored(_best_rows(index, every, rotation, True, positives).select(
        "anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    ranges = anchors.join(pairs, "anchor_id").select(
        *anchors.columns, "number", (F.col("positive_score") * least).alias("least"),
        (F.col("positive_score") * most).alias("most"))
    return _best_rows(index, ranges, rotation, False, negatives).join(pairs, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
