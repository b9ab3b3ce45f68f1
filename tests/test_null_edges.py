"""Edge cases where a missing value must not turn into a number: empty drift
sides, hosts without samples and unknown birth dates."""

import datetime as dt

from pyspark.sql import functions as F

from txnguard.operators.features import add_customer_age
from txnguard.operators.monitoring import drift_between, health


def test_drift_is_zero_when_one_side_is_empty(spark):
    df = spark.createDataFrame([(0.2, False), (0.4, False)], "p double, recent boolean")
    row = drift_between(df, F.col("recent"), "p").first()
    assert row["mean_recent"] is None and row["drift_score"] == 0.0


def test_drift_is_capped_at_one(spark):
    df = spark.createDataFrame([(0.0, False), (0.0, False), (5.0, True), (1.0, True)],
                               "p double, recent boolean")
    assert drift_between(df, F.col("recent"), "p").first()["drift_score"] == 1.0


def test_health_keeps_missing_scores_missing(spark):
    # Made-up telemetry samples for the test.
    rows = [(1, "a", 50.0, 20.0, 100.0), (2, "a", 150.0, None, 2000.0), (3, "b", None, None, None)]
    df = spark.createDataFrame(rows, "sample_id long, host string, cpu_usage double, memory_usage double, "
                                     "response_time double")
    got = {r["host"]: r for r in health(df).collect()}
    assert got["a"]["cpu_score"] == 0.0 and got["a"]["memory_score"] == 0.8
    assert got["b"]["cpu_score"] is None and got["b"]["response_score"] is None
    assert got["ALL"]["response_score"] == 0.0


def test_unknown_birth_date_gets_default_ages(spark):
    df = spark.createDataFrame([(1, dt.date(1990, 7, 16)), (2, None), (3, dt.date(2030, 1, 1))],
                               "record_index long, dob date")
    got = {r["record_index"]: r for r in add_customer_age(df).collect()}
    assert got[1]["age_years"] == 35 and got[1]["age_model"] == 35
    assert got[2]["age_years"] == 35 and got[2]["age_model"] == 40
    assert got[3]["age_years"] == 0 and got[3]["age_category"] is None
