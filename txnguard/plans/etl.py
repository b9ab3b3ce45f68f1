"""Batch ETL: raw transactions → validated, cleaned, feature table on disk.

Stages run in a fixed order because each statistic depends on the rows the
previous step left (median → absolute value → quartiles → clamp). Whole-table
statistics are one small aggregate each; the table is stored as Parquet in the
shared folder after the deduplication shuffles and after the row filter, so
later statistic passes read only the columns they need and recompute nothing.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import columns as C
from ..functions.stats import column_quantiles, modes_of, quantiles, scalars
from ..operators import features as FE
from ..operators.history import card_timeline, trailing_counts, with_velocity
from ..session import ship_package, stored, work_path, write_note
from ..sources.tables import transactions

Stage = Callable[[DataFrame], DataFrame]


class ValidationError(ValueError):
    """The input table cannot be processed."""


def validate(df: DataFrame, required=S.REQUIRED_COLUMNS, max_null_rate: float = 0.5) -> DataFrame:
    """Fail fast on missing columns, empty input or a required column that is
    more than half null (one aggregate)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValidationError(f"missing required columns: {missing}")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    if row["n"] == 0:
        raise ValidationError("input table is empty")
    bad = [c for c in required if row[c] / row["n"] > max_null_rate]
    if bad:
        raise ValidationError(f"columns more than {max_null_rate:.0%} null: {bad}")
    return df


def range_warnings(df: DataFrame) -> dict:
    """Counts of non-positive amounts and out-of-range coordinates; removes nothing."""
    return scalars(df, F.count_if(F.col("amt") <= 0).alias("amt_non_positive"),
                   F.count_if(~F.col("lat").between(-90, 90)).alias("lat_out_of_range"),
                   F.count_if(~F.col("long").between(-180, 180)).alias("long_out_of_range"))


def dedupe(df: DataFrame) -> DataFrame:
    """Drop exact copies, then keep the smallest record_index per trans_num.
    Copies share their record_index, so both steps are one hash aggregate per
    trans_num (min_by on record_index), combined map-side before the shuffle
    and needing no sort."""
    cols = df.columns
    return (df.groupBy("trans_num").agg(F.min_by(F.struct(*cols), F.col("record_index")).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def impute(df: DataFrame, coord_max_null: float = 0.1) -> DataFrame:
    """Fill missing amounts with the median, coordinates with their median
    when under ``coord_max_null`` of them are missing, and gender, category
    and state with their most frequent value. All medians come from one
    distributed ranking pass and all modes from one aggregation."""
    coords = ["lat", "long", "merch_lat", "merch_long"]
    rates = scalars(df, F.count(F.lit(1)).alias("n"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in coords])
    fill_coords = [c for c in coords if rates["n"] and rates[c] / rates["n"] < coord_max_null]
    med = column_quantiles(df, ["amt", *fill_coords], [0.5])
    fills = {}
    for c in ["amt", *fill_coords]:
        if med[c][0.5] is not None:
            fills[c] = F.coalesce(c, F.lit(med[c][0.5]))
    modes = modes_of(df, ["gender", "category", "state"])
    for c, m in modes.items():
        fills[c] = F.coalesce(c, F.lit(m if m is not None else "unknown"))
    return df.withColumns(fills)


def fix_quality(df: DataFrame) -> DataFrame:
    df = df.withColumn("amt", F.abs("amt"))
    df = df.where((F.col("lat").isNull() | F.col("lat").between(-90, 90)) &
                  (F.col("long").isNull() | F.col("long").between(-180, 180)))
    return df.withColumns({c: C.norm_upper(c) for c in ("gender", "category", "state")})


def cap_outliers(df: DataFrame, low_k: float = 1.5, high_k: float = 3.0) -> DataFrame:
    q = quantiles(df, "amt", [0.25, 0.75])
    if q[0.25] is None:
        return df
    iqr = q[0.75] - q[0.25]
    lo, hi = q[0.25] - low_k * iqr, q[0.75] + high_k * iqr
    a = F.col("amt")
    return df.withColumn("amt", F.when(a < lo, F.lit(lo)).when(a > hi, F.lit(hi)).otherwise(a))


def add_all_features(df: DataFrame) -> DataFrame:
    """All feature families on the cleaned rows: amount, location, time, age,
    risk, percentiles, per-card history and profiles (the whole-table amount
    statistics are computed once and shared). Rows without a card number keep
    null in the history columns.

    What needs other rows is joined first. The many columns that follow from a
    row alone are added last, so no shuffle carries them."""
    st = FE.amount_stats(df)
    rows = df.select("record_index", "cc_num", "trans_date_trans_time", "amt")
    history = FE.with_history_inputs(with_velocity(card_timeline(rows))).select("record_index", *CARD_COLUMNS)
    percentiles = FE.add_amount_percentiles(df.select("record_index", "amt", "category")).drop("amt", "category")
    clean, df = df, FE.add_customer_age(df)
    for joined in (percentiles, history, trailing_counts(rows)):
        df = df.join(joined, "record_index", "left")
    df = FE.add_merchant_profile(FE.add_customer_profile(df, clean), clean)
    df = FE.add_amount_features(df, st)
    df = FE.add_categorical_flags(df)
    df = FE.add_geo_features(df)
    df = FE.add_location_clusters(df)
    df = FE.add_time_features(df)
    df = df.withColumns({"planar_distance_km": C.planar_km("lat", "long", "merch_lat", "merch_long"),
                         "event_ts": F.timestamp_seconds("unix_time")})
    return FE.add_risk_scores(df, st["amt_q"])


CARD_COLUMNS = ["prev_transaction_time", "time_since_last_transaction", "is_rapid_transaction", "is_very_rapid",
                "transaction_time", "transaction_avg", "transaction_std", "avg_to_date", "std_to_date"]
CLEANED_COLUMNS = ["trans_num", "record_index", "trans_date_trans_time", "cc_num", "category", "amt",
                   "gender", "state", "lat", "long", "merch_lat", "merch_long", "is_fraud"]


def default_stages() -> list[tuple[str, Stage]]:
    return [("dedupe", lambda d: stored(dedupe(d), "deduplicated")),
            ("impute", impute),
            ("fix_quality", lambda d: stored(fix_quality(d), "cleaned")),
            ("cap_outliers", cap_outliers)]


def run_cleaning(df: DataFrame, stages: list[tuple[str, Stage]] | None = None,
                 report: list | None = None) -> DataFrame:
    """Validate, report ranges, then apply the named stages in order,
    recording rows out and seconds per stage in ``report``."""
    report = report if report is not None else []
    t = time.time()
    validate(df)
    report.append({"stage": "validate", "seconds": round(time.time() - t, 3), **range_warnings(df)})
    for name, fn in (stages if stages is not None else default_stages()):
        t = time.time()
        df = fn(df)
        report.append({"stage": name, "rows": df.count(), "seconds": round(time.time() - t, 3)})
    return df


def etl(df: DataFrame, out_dir: str, stages=None) -> tuple[DataFrame, list]:
    """Clean, add features and write the feature table to ``out_dir``."""
    report: list = []
    clean = run_cleaning(df, stages, report)
    t = time.time()
    feats = add_all_features(clean)
    feats.write.mode("overwrite").parquet(os.path.join(out_dir, "features"))
    report.append({"stage": "features_export", "seconds": round(time.time() - t, 3)})
    write_note(df.sparkSession, os.path.join(out_dir, "stage_report"), json.dumps(report, default=str))
    return clean, report


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card_transactions → cleaned feature table; returns the cleaned rows."""
    out = work_path(spark, "etl")
    clean, _ = etl(transactions(spark, data_dir), out)
    return clean.select(*CLEANED_COLUMNS)


def with_stage(stages: list[tuple[str, Stage]], name: str, fn: Stage,
               after: str | None = None) -> list[tuple[str, Stage]]:
    """Insert a user step after ``after`` (or at the end)."""
    out = list(stages)
    pos = len(out) if after is None else [n for n, _ in out].index(after) + 1
    out.insert(pos, (name, fn))
    return out


def without_stage(stages: list[tuple[str, Stage]], name: str) -> list[tuple[str, Stage]]:
    return [(n, f) for n, f in stages if n != name]


def flag_large_amounts(df: DataFrame, limit: float = 1000.0) -> DataFrame:
    """Example user step: mark amounts above a review limit."""
    return df.withColumn("needs_review", F.col("amt") > limit)


def custom_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with a user step added and the outlier clamp removed."""
    stages = with_stage(without_stage(default_stages(), "cap_outliers"), "flag_large_amounts",
                        flag_large_amounts, after="fix_quality")
    return run_cleaning(transactions(spark, data_dir), stages).select(*CLEANED_COLUMNS, "needs_review")


def map_chunks(df: DataFrame, fn, schema: str) -> DataFrame:
    """Apply a user pandas function to every Arrow batch of every partition;
    the results form one table. A failing chunk fails the job (it is retried
    by Spark, never silently dropped)."""
    ship_package(df.sparkSession)

    def run(it):
        for pdf in it:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def _cents_and_night(pdf):
    import pandas as pd
    hour = pd.to_datetime(pdf["trans_date_trans_time"]).dt.hour
    return pd.DataFrame({"record_index": pdf["record_index"],
                         "amount_cents": (pdf["amt"] * 100).round().astype("Int64"),
                         "is_night": ((hour >= 23) | (hour <= 5)).astype("int32")})


def map_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example chunk function over card_transactions: amount in cents and a
    night flag per row."""
    df = transactions(spark, data_dir).select("record_index", "trans_date_trans_time", "amt")
    return map_chunks(df, _cents_and_night, "record_index long, amount_cents long, is_night int")


# Reference SQL (DuckDB dialect) for the cleaned rows the job returns, step by
# step in the job's order.

def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM t1 WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


def _fill_coord_sql(c: str) -> str:
    return (f"coalesce({c}, CASE WHEN (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM t1) "
            f"< 0.1 * (SELECT count(*) FROM t1) THEN (SELECT quantile_cont({c}, 0.5) FROM t1) END)")


def _norm_sql(c: str) -> str:
    return f"upper(regexp_replace(coalesce({c}, {_mode_sql(c)}), '^\\s+|\\s+$', '', 'g'))"


ETL_JOB_SQL = f"""
WITH t0 AS (SELECT DISTINCT * FROM card_transactions),
t1 AS (SELECT * FROM t0 QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY record_index) = 1),
t2 AS (SELECT trans_num, record_index, trans_date_trans_time, cc_num, is_fraud,
              abs(coalesce(amt, (SELECT quantile_cont(amt, 0.5) FROM t1))) AS amt,
              {_fill_coord_sql("lat")} AS lat, {_fill_coord_sql("long")} AS long,
              {_fill_coord_sql("merch_lat")} AS merch_lat, {_fill_coord_sql("merch_long")} AS merch_long,
              {_norm_sql("gender")} AS gender, {_norm_sql("category")} AS category, {_norm_sql("state")} AS state
       FROM t1),
t3 AS (SELECT * FROM t2 WHERE (lat IS NULL OR lat BETWEEN -90 AND 90) AND (long IS NULL OR long BETWEEN -180 AND 180)),
q AS (SELECT quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.75) AS q3 FROM t3)
SELECT trans_num, record_index, trans_date_trans_time, cc_num, category,
       CASE WHEN amt < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
            WHEN amt > q3 + 3.0 * (q3 - q1) THEN q3 + 3.0 * (q3 - q1) ELSE amt END AS amt,
       gender, state, lat, long, merch_lat, merch_long, is_fraud
FROM t3, q
"""
