"""Exact, repeatable splits: quotas hold per class and membership depends only
on the row key, not on partitioning."""

import random

from txnguard.operators import training
from txnguard.operators.training import stratified, undersample_rows


def _frame(spark, parts):
    rng = random.Random(11)
    rows = [(i, 1 if rng.random() < 0.07 else 0) for i in range(2000)]
    return spark.createDataFrame(rows, "record_index long, is_fraud int").repartition(parts)


def _assign(df):
    return {r["record_index"]: r["split"] for r in df.collect()}


def test_stratified_quotas_and_stability(spark):
    a = _assign(stratified(_frame(spark, 3), {"train": 0.6, "validation": 0.2}, "test"))
    b = _assign(stratified(_frame(spark, 11), {"train": 0.6, "validation": 0.2}, "test"))
    assert a == b
    rows = _frame(spark, 1).collect()
    for label in (0, 1):
        ids = [r["record_index"] for r in rows if r["is_fraud"] == label]
        n = len(ids)
        got = [a[i] for i in ids]
        assert got.count("train") == int(n * 0.6) and got.count("validation") == int(n * 0.2)
        assert got.count("test") == n - int(n * 0.6) - int(n * 0.2)


def test_undersample_keeps_all_frauds_and_a_stable_fifth(spark):
    a = undersample_rows(_frame(spark, 4))
    b = undersample_rows(_frame(spark, 9))
    ka = sorted(r["record_index"] for r in a.collect())
    kb = sorted(r["record_index"] for r in b.collect())
    assert ka == kb
    frauds = sum(1 for r in _frame(spark, 1).collect() if r["is_fraud"] == 1)
    kept = a.groupBy("is_fraud").count().collect()
    counts = {r["is_fraud"]: r["count"] for r in kept}
    assert counts[1] == frauds and counts[0] == 5 * frauds


def test_bundle_split_quotas(spark, odd_dir):
    import os

    from txnguard.plans.export import dataset_bundle_export

    t = spark.read.parquet(os.path.join(odd_dir, "card_transactions.parquet")).dropDuplicates()
    n = {r["is_fraud"]: r["count"] for r in t.groupBy("is_fraud").count().collect()}
    expected = {"validation": [0, 0], "test": [0, 0], "train": [0, 0]}
    for label, size in n.items():
        cut = int(0.2 * size)
        for split, rows in (("validation", cut), ("test", cut), ("train", size - 2 * cut)):
            expected[split][0] += rows
            expected[split][1] += rows if label == 1 else 0
    got = {r["split"]: [r["rows"], r["frauds"]] for r in dataset_bundle_export(spark, odd_dir).collect()}
    assert got == expected


def test_rows_are_found_by_narrowing(spark):
    # Few hashes share their leading bits, many are equal, and some keys repeat.
    rows = [((i * 7919 % 40 - 20) << 50 | i % 3, i // 2) for i in range(400)] + [(5, k) for k in range(100)]
    df = spark.createDataFrame(rows, "h long, k long")
    ordered = sorted(rows)
    for position in (0, 1, 57, 250, 263, 499):
        assert training._row_at(df, position, few=3) == ordered[position]
