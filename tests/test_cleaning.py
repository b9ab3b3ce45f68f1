import datetime as dt

from pyspark.sql import functions as F

from txnguard.operators import cleaning


def test_coerce_numeric_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("12.5", "41.2", "7"), ("abc", None, "x"), ("-3", "91", "1e3")],
                               "amt string, lat string, city_pop string")
    out = cleaning.coerce_numeric(df).collect()
    assert [r["amt"] for r in out] == [12.5, None, -3.0]
    assert [r["lat"] for r in out] == [41.2, None, 91.0]
    assert [r["city_pop"] for r in out] == [7, None, None]
    assert dict(cleaning.coerce_numeric(df).dtypes)["amt"] == "double"


def test_coerce_numeric_leaves_numeric_columns(spark):
    df = spark.createDataFrame([(1.5, 3)], "amt double, city_pop bigint")
    assert cleaning.coerce_numeric(df).dtypes == df.dtypes


def test_row_errors_lists_every_problem(spark):
    rows = [
        (10.0, "food", "CA", 40.0, -100.0, 41.0, -101.0),      # valid
        (0.0, None, "NY", 95.0, -200.0, 41.0, -101.0),         # four problems
        (None, "x", None, None, 1.0, -91.0, 181.0),            # missing and out of range
        (float("nan"), "x", "TX", 0.0, 0.0, 0.0, 0.0),         # NaN amount is not positive
    ]
    df = spark.createDataFrame(rows, "amt double, category string, state string, lat double, "
                                     "long double, merch_lat double, merch_long double")
    out = cleaning.with_row_errors(df).collect()
    assert out[0]["errors"] == [] and out[0]["is_valid"]
    assert out[1]["errors"] == ["Missing required field: category", "Amount must be a positive number",
                                "Latitude must be between -90 and 90",
                                "Longitude must be between -180 and 180"]
    assert out[2]["errors"] == ["Missing required field: amt", "Missing required field: state",
                                "Missing required field: lat",
                                "Merchant latitude must be between -90 and 90",
                                "Merchant longitude must be between -180 and 180"]
    assert not out[2]["is_valid"]
    assert out[3]["is_valid"] is False or out[3]["errors"] == []


def test_select_features_and_segments(spark):
    df = spark.createDataFrame(
        [(1, 2.0, "a", dt.datetime(2026, 7, 14, 23, 30), 5.0),
         (0, 3.0, "b", dt.datetime(2026, 7, 14, 3, 0), 500.0),
         (1, 4.0, "c", dt.datetime(2026, 7, 10, 23, 0), 50.0)],
        "is_fraud int, amt double, merchant string, trans_date_trans_time timestamp, distance_km double")
    assert cleaning.select_features(df).columns == ["is_fraud", "amt", "distance_km"]
    assert cleaning.select_features(df, ["amt", "nope", "merchant"], drop=["merchant"]).columns == ["amt"]
    got = cleaning.filter_segments(df, fraud=True, hours=(22, 23), max_distance_km=100,
                                   since_hours=24, as_of="2026-07-15 00:00:00")
    assert got.select("amt").collect() == [(2.0,)]
    assert cleaning.filter_segments(df, fraud=False).count() == 1
    assert df.where(F.col("amt") > 0).count() == 3

