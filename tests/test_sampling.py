"""Sampling and approximate operators: exact sizes, stable choice, bounded
error."""

import os

import numpy as np

from txnguard.operators import reports


def test_map_sample_sizes_and_stability(spark, sf_dir):
    t = (spark.read.parquet(os.path.join(sf_dir, "card_transactions.parquet")).dropDuplicates()
         .where("lat IS NOT NULL AND long IS NOT NULL"))
    frauds = {r[0] for r in t.where("is_fraud = 1").select("record_index").collect()}
    legit = t.where("is_fraud = 0").count()
    a = reports.map_sample(spark, sf_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = reports.map_sample(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    assert {r["record_index"] for r in a if r["is_fraud"] == 1} == frauds
    assert sum(1 for r in a if r["is_fraud"] == 0) == min(1000, legit)


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    t = spark.read.parquet(os.path.join(sf_dir, "card_transactions.parquet")).where("amt IS NOT NULL")
    amounts = np.sort(np.array([r[0] for r in t.select("amt").collect()]))
    n = len(amounts)
    got = [r for r in reports.approx_amount_quantiles(spark, sf_dir).collect() if r["category"] == "ALL"]
    assert got
    for r in got:
        lo = np.searchsorted(amounts, r["value"], side="left")
        hi = np.searchsorted(amounts, r["value"], side="right")
        target = r["q"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
