"""Mined negatives against scoring every pair."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnguard.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, number int, score int"


def expected(rows, scale=256):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(scale * float(np.float32(x))) for x in vector], label)
    out = []
    for a, (vector, label) in usable.items():
        if a % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), b, own) for b, (v, own) in usable.items() if b != a)
        for p, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [(n, b) for n, b, own in scored if own != label and -30 * p <= -100 * n <= -90 * p][:10]
            out += [(a, positive, k, b, -p, -n) for k, (n, b) in enumerate(near, 1)]
    return sorted(out)


def vectors(n, size, seed, spread=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    for k in range(n):
        v = centres[k % 4] + spread * rng.normal(size=size)
        yield k, [float(x) for x in v / np.linalg.norm(v)], int(rng.integers(3)), k, k


@pytest.mark.parametrize("size,spread", [(64, 1.0), (64, 0.6), (7, 0.5)], ids=["wide", "tight", "short"])
def test_equals_scoring_all_pairs(spark, size, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 12)
    rows = list(vectors(600, size, 3, spread))
    odd = random.Random(4)
    for k in range(0, 600, 9):  # copies of one vector tie
        rows[k] = (k, rows[0][1], odd.choice([0, 1, 2, None]), k, k)
    rows[5], rows[20], rows[40] = (5, None, 1, 0, 0), (20, [math.nan] * size, 1, 0, 0), (40, [0.0] * size, 1, 0, 0)
    rows[6], rows[60] = (6, [None] * size, 1, 0, 0), (60, [-x for x in rows[0][1]][:3], 1, 0, 0)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 20 == 0).collect()))
    assert got == expected(rows) and len(got) > 100


def test_intervals_hold_and_leave_rows_out():
    rng = np.random.default_rng(1)
    values = rng.integers(-100, 100, (2000, 64))
    rotation = np.linalg.qr(rng.normal(size=(256, 64)))[0]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([0] * 2000), pa.array(list(values))],
                                       ["vec_id", "label", "values"])
    coded = next(hard_negatives._coded(rotation)([batch]))
    code = np.frombuffer(b"".join(coded.column("code").to_pylist()), np.uint64).reshape(2000, -1)
    low, high = hard_negatives._Anchors(values[:50], rotation).bounds(
        slice(0, 50), code, np.bitwise_count(code).sum(1, dtype=np.int32),
        *(np.asarray(coded.column(c)) for c in ("slope", "reach", "rest")))
    scores = values @ values[:50].T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < 0.4 * (values ** 2).sum(1)[:50]).mean() > 0.3


def test_repeated_rows_and_no_rows(spark):
    rows = list(vectors(60, 8, 5))
    table = spark.createDataFrame(rows, SCHEMA)
    once = hard_negatives.mine(table, F.col("vec_id") == 0).count()
    assert hard_negatives.mine(table.unionByName(table.where("vec_id = 0")), F.col("vec_id") == 0).count() == once > 0
    assert hard_negatives.mine(table.where("false"), F.col("vec_id") == 0).count() == 0
