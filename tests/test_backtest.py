"""Scoring logged transactions again with the card's history of their time.

The transactions are made up for the tests."""

import datetime as dt
import json
import random
import statistics

import numpy as np
import pytest

from txnguard.operators.evaluation import prediction_label_join
from txnguard.operators.history import history_to_date
from txnguard.plans import modeling
from txnguard.schema import REQUEST_FIELDS
from txnguard.sources.logs import store_path

START = dt.datetime(2026, 7, 1)


def test_history_ends_at_each_row(spark):
    rng = random.Random(3)

    def some(n, first, days):
        return [(first + k, rng.choice(["a", "a", "b", "c"]), START + dt.timedelta(days=rng.randint(*days)),
                 rng.choice([None, 5.0, 7.25, 900.0])) for k in range(n)]

    history, rows = some(150, 0, (-40, 30)), some(60, 0, (0, 12)) + [(99, "new", START, 3.0)]
    schema = "record_index long, cc_num string, trans_date_trans_time timestamp, amt double"
    got = history_to_date(spark.createDataFrame(rows, schema), spark.createDataFrame(history, schema)).collect()
    assert sorted(r.record_index for r in got) == sorted(r[0] for r in rows)
    line = sorted([(t, 0, i, c, a) for i, c, t, a in history] + [(t, 1, i, c, a) for i, c, t, a in rows])
    for r in got:
        place = next(k for k, x in enumerate(line) if x[1:3] == (1, r.record_index))
        own = [x for x in line[:place + 1] if x[3] == r.cc_num]
        amounts = [x[4] for x in own if x[4] is not None]
        assert r.prev_ts == (own[-2][0] if len(own) > 1 else None)
        assert r.n_to_date == len(amounts)
        assert r.avg_to_date == (pytest.approx(statistics.mean(amounts)) if amounts else None)
        assert r.std_to_date == (pytest.approx(statistics.stdev(amounts), abs=1e-9) if len(amounts) > 1 else None)


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_challenger_scores_every_usable_log_row(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd_dir":
        modeling.train_and_save(spark, data_dir, {"random_forest": modeling.TR.PRESETS["random_forest"]})
    log = {r.log_id: r for r in spark.read.parquet(f"{data_dir}/prediction_log.parquet").collect()}
    labels = {r.transaction_id: r.actual_fraud for r in prediction_label_join(spark, data_dir).collect()}
    got = modeling.challenger_backtest(spark, data_dir).collect()
    assert len(got) == len(log) and {r.log_id for r in got} == set(log)
    for r in got:
        logged = log[r.log_id]
        try:
            sent = json.loads(logged.transaction_data or "null")
        except ValueError:
            sent = None
        usable = isinstance(sent, dict) and all(sent.get(f) is not None for f in REQUEST_FIELDS) and float(sent["amt"]) > 0
        assert (r.challenger_probability is not None) == usable == (r.challenger_fraud is not None)
        assert (r.transaction_id, r.model_version, r.logged_fraud) == (
            logged.transaction_id, logged.model_version, logged.is_fraud)
        assert r.actual_fraud == labels.get(r.transaction_id)
    judged = [r for r in got if r.challenger_probability is not None and r.actual_fraud is not None]
    frauds = [r.challenger_probability for r in judged if r.actual_fraud]
    legit = np.array([r.challenger_probability for r in judged if not r.actual_fraud])
    auc = np.mean([(legit < p).mean() + (legit == p).mean() / 2 for p in frauds])
    assert len(frauds) < 50 or auc >= 0.7
    stored = {r.scores: r for r in spark.read.parquet(store_path(spark, "challenger_metrics", data_dir)).collect()}
    assert set(stored) == {"logged", "challenger"} and stored["challenger"].n == stored["logged"].n == len(judged)
    assert stored["challenger"].roc_auc == pytest.approx(auc)
