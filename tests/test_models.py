"""Model queries checked by held-out quality (rank AUC computed here with
numpy) and, for the logistic baseline, by optimality of its coefficients."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.operators import features, training
from txnguard.plans import modeling


def _auc(scores, labels):
    scores, labels = np.asarray(scores, float), np.asarray(labels, bool)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos, neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def labels(spark, sf_dir):
    t = spark.read.parquet(os.path.join(sf_dir, "card_transactions.parquet"))
    return {r[0]: (r[1], r[2]) for r in t.select("record_index", "is_fraud", "trans_date_trans_time").collect()}


def test_random_forest_separates_frauds(spark, sf_dir, labels):
    got = training.train_random_forest(spark, sf_dir).collect()
    p = [r["fraud_probability"] for r in got]
    assert all(0.0 <= x <= 1.0 for x in p)
    assert _auc(p, [labels[r["record_index"]][0] == 1 for r in got]) >= 0.85


def test_both_boosted_presets_separate_frauds(spark, sf_dir, labels):
    got = training.train_gbt(spark, sf_dir).collect()
    keys = {preset: [r["record_index"] for r in got if r["preset"] == preset] for preset in ("weighted", "balanced")}
    assert sorted(keys["weighted"]) == sorted(keys["balanced"]) == sorted(set(keys["weighted"]))
    for preset in keys:
        rows = [r for r in got if r["preset"] == preset]
        assert all(0 <= r["fraud_probability"] <= 1 for r in rows)
        assert _auc([r["fraud_probability"] for r in rows], [labels[r["record_index"]][0] == 1 for r in rows]) >= 0.85


def test_random_search_scores_every_draw_on_every_fold(spark, sf_dir):
    got = training.random_search(spark, sf_dir).collect()
    assert len({(r["family"], r["params"]) for r in got}) == len(got) == 12
    assert all(len(r["fold_auc"]) == 3 and np.isclose(np.mean(r["fold_auc"]), r["cv_auc"]) for r in got)
    assert [r["cv_auc"] for r in got if r["best"]] == [max(r["cv_auc"] for r in got)]
    assert min(r["cv_auc"] for r in got) > 0.85


def test_training_job_keeps_the_best_candidate(spark, sf_dir):
    got = modeling.training_job(spark, sf_dir).collect()
    assert {r["model_name"] for r in got} == set(training.PRESETS)
    best = min(got, key=lambda r: (-r["val_auc"], r["model_name"]))
    assert [r for r in got if r["chosen"]] == [best] and best["test_auc"] >= 0.85
    assert modeling.load_model(spark, sf_dir)[2]["model_name"] == best["model_name"]


def test_isolation_forest_scores_and_flag_share(spark, sf_dir, labels):
    got = training.isolation_forest(spark, sf_dir).collect()
    scores = np.array([r["anomaly_score"] for r in got])
    assert ((scores > 0) & (scores <= 1)).all()
    train = [r for r in got if labels[r["record_index"]][1].year < 2026]
    contamination = np.mean([labels[r["record_index"]][0] == 1 for r in train])
    flagged = np.mean([r["is_anomaly"] for r in train])
    assert abs(flagged - contamination) <= 0.001
    assert _auc(scores, [labels[r["record_index"]][0] == 1 for r in got]) >= 0.6


def test_logistic_coefficients_are_the_regularised_optimum(spark, sf_dir):
    coef = {r["feature"]: r["coefficient"] for r in training.train_logistic(spark, sf_dir).collect()}
    t = spark.read.parquet(os.path.join(sf_dir, "card_transactions.parquet")).select(
        "record_index", "trans_date_trans_time").dropDuplicates(["record_index"])
    rows = (features.features_original(spark, sf_dir).join(t, "record_index")
            .where(F.col("trans_date_trans_time") < F.lit("2026-01-01").cast("timestamp"))
            .na.drop(subset=S.ORIGINAL_FEATURES).collect())
    x = np.array([[float(r[f]) for f in S.ORIGINAL_FEATURES] for r in rows])
    y = np.array([float(r["is_fraud"]) for r in rows])
    sd = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd)
    w = np.array([coef[f] for f in S.ORIGINAL_FEATURES])
    b = coef["intercept"]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) + w
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-3 * len(y) ** 0.5 and abs(grad_b) < 1e-3 * len(y) ** 0.5


def test_stored_models_are_checked_and_go_stale_with_their_data(spark, sf_dir, tmp_path):
    forest = {"random_forest": {**training.PRESETS["random_forest"], "numTrees": 20}}
    table = spark.read.parquet(os.path.join(sf_dir, "card_transactions.parquet"))
    table.write.parquet(str(tmp_path / "card_transactions.parquet"))
    data_dir = str(tmp_path)
    modeling.train_and_save(spark, data_dir, forest)
    rows = modeling.sink_model(spark, data_dir).collect()
    assert {r["artifact"] for r in rows} == set(modeling.ARTIFACTS)
    assert all(r["intact"] and r["changed_scores"] == 0 for r in rows)

    first = modeling.stored_version(spark, data_dir)
    spark.createDataFrame([("merchant", "new", 0)], "column_name string, value string, code int") \
        .write.mode("append").parquet(os.path.join(first, "codes"))
    with pytest.raises(RuntimeError, match="altered: codes"):
        modeling.load_model(spark, data_dir)

    before = modeling.data_fingerprint(spark, data_dir)
    table.where("record_index = 5").withColumn("record_index", F.lit(10**9).cast("long")) \
        .write.mode("append").parquet(str(tmp_path / "card_transactions.parquet"))
    assert modeling.data_fingerprint(spark, data_dir) != before
