"""Cases and travel over many days against plain Python, and retraining with new feedback."""

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from txnguard.operators import investigation
from txnguard.plans import retraining

START = dt.datetime(2026, 3, 1, 22)
FEEDBACK = "feedback_id long, transaction_id string, actual_fraud boolean, reported_at timestamp"


def test_cases_over_many_days(spark):
    rng = random.Random(3)
    alerts, at = [], {}
    for i in range(300):
        card = f"card {i % 3}"
        at[card] = at.get(card, START) + dt.timedelta(hours=rng.choice([0, 1, 5, 23.9, 24, 24.1, 60]))
        alerts.append((f"t{i}", card, at[card], 1.5, 0.9))
    rng.shuffle(alerts)
    # Made-up outcomes, with a report that was later corrected.
    feedback = [(1, "t0", True, START), (2, "t0", False, START), (3, "t1", True, START), (4, "t2", None, START)]
    expected = {}
    for _, card, time, *_ in sorted(alerts, key=lambda a: a[2]):
        bursts = expected.setdefault(card, [])
        if not bursts or time - bursts[-1][-1] > dt.timedelta(hours=24):
            bursts.append([])
        bursts[-1].append(time)
    df = spark.createDataFrame(alerts, "transaction_id string, cc_num string, prediction_timestamp timestamp, "
                                       "amount double, fraud_probability double")
    rows = investigation.cases(df, spark.createDataFrame(feedback, FEEDBACK)).collect()
    assert sorted((r.cc_num, r.opened_at, r.last_alert_at, r.alerts) for r in rows) == sorted(
        (card, b[0], b[-1], len(b)) for card, bursts in expected.items() for b in bursts)
    assert [sum(r[c] for r in rows) for c in ("confirmed_frauds", "false_alarms", "unresolved")] == [1, 1, 298]


def test_travel_across_midnight_and_at_the_same_time(spark):
    places = [(0, 0.0, 0.0), (1, 0.0, 8.0), (1, 0.0, 8.0), (3, 0.0, 50.0), (3, 0.0, 50.5), (90, 0.0, 0.0), (91, None, 0.0),
              (92, 0.0, 181.0)]
    rows = [(i, "card", START + dt.timedelta(hours=h), lat, lon, 0) for i, (h, lat, lon) in enumerate(places)]
    df = spark.createDataFrame(rows + [(99, None, START, 1.0, 1.0, 1)],
                               "record_index long, cc_num string, trans_date_trans_time timestamp, merch_lat double, "
                               "merch_long double, is_fraud int")
    found = {r.record_index: r for r in investigation.fast_moves(df).collect()}
    # 8 degrees in an hour are 890 km, 42 degrees in two hours 4670 km.
    assert sorted((i, r.previous_record_index) for i, r in found.items()) == [(3, 2), (4, 3)]
    assert math.isclose(found[4].km, math.radians(0.5) * 6371.0) and found[4].hours == 0


def test_new_feedback_adds_each_transaction_once(spark, sf_dir):
    history = spark.read.parquet(f"{sf_dir}/card_transactions.parquet").limit(5).cache()
    known = history.first().trans_num
    log = spark.read.parquet(f"{sf_dir}/prediction_log.parquet")
    data = log.where("transaction_data IS NOT NULL").first().transaction_data
    # Made-up log rows: a repeated id, one that history has, and two that fail the checks.
    rows = [(1, "a", data), (2, "a", data), (3, known, data), (4, "b", "no object"),
            (5, "c", json.dumps(json.loads(data) | {"amt": -1})), (6, "d", data)]
    log = spark.createDataFrame(rows, "log_id long, transaction_id string, transaction_data string")

    def added(*ids):
        feedback = spark.createDataFrame([(i, t, t == "a", START) for i, t in enumerate(ids)], FEEDBACK)
        outcomes = retraining.checked_outcomes(log, feedback)
        failed = {r.transaction_id: r.reason for r in outcomes.where("reason IS NOT NULL").collect()}
        new = retraining.confirmed_rows(outcomes.where("reason IS NULL"), history)
        assert set(history.columns) - set(new.columns) == {"record_index"}
        return sorted((r.trans_num, r.is_fraud) for r in new.select("trans_num", F.col("is_fraud")).collect()), failed

    assert added("a", known, "b") == ([("a", 1)], {"b": "no_transaction"})
    assert added("a", "a", known, "b", "c", "d") == ([("a", 1), ("d", 0)], {"b": "no_transaction", "c": "bad_amount"})
