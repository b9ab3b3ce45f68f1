"""Distributed exact quantiles and ranks against numpy over small groups with
ties, nulls, a single-row group and one group holding most rows."""

import random

import numpy as np
import pytest

from txnguard.functions.stats import (average_rank_percentile, column_quantiles, exact_quantiles,
                                      modes_of, value_ranks)


@pytest.fixture(scope="module")
def frame(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.choice(range(40)))) for _ in range(700)]
    rows += [("b", rng.uniform(-10, 10)) for _ in range(50)]
    rows += [("b", None)] * 5 + [("single", 4.5), ("nulls", None)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_match_numpy_linear(frame):
    rows, df = frame
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {(r["g"], round(r["q"], 6)): r["value"] for r in exact_quantiles(df, "v", qs, ["g"]).collect()}
    for g in ("hot", "b", "single"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        for q in qs:
            assert got[(g, round(q, 6))] == pytest.approx(float(np.quantile(xs, q)), rel=1e-12, abs=1e-12)
    assert not any(k[0] == "nulls" for k in got)


def test_value_ranks_count_rows_below(frame):
    rows, df = frame
    for r in value_ranks(df, "v", ["g"]).collect():
        xs = [v for k, v in rows if k == r["g"] and v is not None]
        assert r["below"] == sum(1 for x in xs if x < r["v"])
        assert r["cnt"] == sum(1 for x in xs if x == r["v"]) and r["n"] == len(xs)


def test_average_rank_percentile(frame):
    rows, df = frame
    out = average_rank_percentile(df, "v", ["g"]).collect()
    assert len(out) == len(rows)
    for r in out:
        if r["v"] is None:
            assert r["percentile"] is None
            continue
        xs = [v for k, v in rows if k == r["g"] and v is not None]
        below = sum(1 for x in xs if x < r["v"])
        eq = sum(1 for x in xs if x == r["v"])
        assert r["percentile"] == pytest.approx((below + (eq + 1) / 2) / len(xs))


def test_column_quantiles_and_modes(spark):
    df = spark.createDataFrame([(1.0, 10, "x"), (2.0, None, "y"), (3.0, 30, "y"), (None, 20, None)],
                               "a double, b long, c string")
    q = column_quantiles(df, ["a", "b"], [0.5, 0.75])
    assert q["a"] == {0.5: 2.0, 0.75: 2.5} and q["b"] == {0.5: 20.0, 0.75: 25.0}
    assert modes_of(df, ["c", "b"]) == {"c": "y", "b": "10"}
