"""Jobs that append evaluation and alert results to stored history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.evaluation import PREDICTION_LABEL_JOIN_SQL, confusion, model_metrics, pairs_of
from ..session import current_table, publish_table
from ..sources.logs import store_path
from ..sources.tables import prediction_log


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model evaluation of logged scores against confirmed outcomes,
    appended to the evaluation history with run time, sample size and fraud rate."""
    pairs = pairs_of(spark, data_dir)
    m = model_metrics(pairs)
    rate = pairs.withColumn("model_version", F.coalesce("model_version", F.lit("unknown"))) \
        .groupBy("model_version").agg(F.avg(F.col("actual_fraud").cast("double")).alias("fraud_rate"))
    rows = m.collect()
    hist = spark.createDataFrame(rows, m.schema).join(rate, "model_version", "left").withColumn(
        "evaluated_at", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
    hist.write.mode("append").parquet(store_path(spark, "evaluation_history", data_dir))
    return spark.createDataFrame(rows, m.schema)


def daily_alerts(log: DataFrame, pairs: DataFrame, expected: float = 0.05, drift: float = 0.1,
                 min_rows: int = 100, min_pairs: int = 50, min_accuracy: float = 0.85,
                 max_ms: float = 1000.0) -> DataFrame:
    """One row per alert raised on a UTC day of the log."""
    day = F.to_date("prediction_timestamp").alias("alert_date")
    d = log.groupBy(day).agg(F.count(F.lit(1)).alias("rows"),
                             F.avg(F.col("is_fraud").cast("double")).alias("share"),
                             F.avg(F.col("processing_time_ms").cast("double")).alias("ms"))
    acc = confusion(pairs.withColumn("alert_date", F.to_date("prediction_timestamp")), ["alert_date"]) \
        .select("alert_date", F.col("n").alias("pairs"), "accuracy")
    j = d.join(acc, "alert_date", "left")
    def alert(kind, severity, value):
        return F.struct(F.lit(kind).alias("alert_type"), F.lit(severity).alias("severity"),
                        F.col(value).cast("double").alias("value"))

    items = F.array(
        F.when((F.col("rows") >= min_rows) & (F.abs(F.col("share") - expected) > drift),
               alert("model_drift", "high", "share")),
        F.when((F.col("pairs") >= min_pairs) & (F.col("accuracy") < min_accuracy),
               alert("performance_degradation", "high", "accuracy")),
        F.when(F.col("ms") > max_ms, alert("high_latency", "medium", "ms")))
    return j.select("alert_date", F.explode(F.array_compact(items)).alias("a")).select(
        "alert_date", "a.alert_type", "a.severity", F.col("a.value").cast("double").alias("value"))


def monitoring_alerts_job(spark: SparkSession, data_dir: str, keep_days: int = 7) -> DataFrame:
    """Daily drift, degradation and latency alerts, appended to an alert log
    from which alerts older than ``keep_days`` are dropped."""
    alerts = daily_alerts(prediction_log(spark, data_dir), pairs_of(spark, data_dir))
    rows = alerts.collect()
    path = store_path(spark, "alert_log", data_dir)
    new = spark.createDataFrame(rows, alerts.schema)
    old = current_table(spark, path)
    merged = new if old is None else old.join(new.select("alert_date", "alert_type"),
                                              ["alert_date", "alert_type"], "left_anti").unionByName(new)
    newest = merged.agg(F.max("alert_date").alias("m")).first()["m"]
    if newest is not None:
        merged = merged.where(F.col("alert_date") > F.date_sub(F.lit(newest), keep_days))
    publish_table(merged, path)
    return new


# Reference SQL (DuckDB dialect) for the alerts the job raises.

MONITORING_ALERTS_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
d AS (SELECT CAST(prediction_timestamp AS DATE) AS alert_date, count(*) AS rows,
             avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) AS share, avg(processing_time_ms) AS ms
      FROM prediction_log GROUP BY 1),
a AS (SELECT CAST(prediction_timestamp AS DATE) AS alert_date, count(*) AS pairs,
             avg(CASE WHEN predicted_fraud = actual_fraud THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs GROUP BY 1),
j AS (SELECT * FROM d LEFT JOIN a USING (alert_date))
SELECT alert_date, 'model_drift' AS alert_type, 'high' AS severity, share AS value FROM j
WHERE rows >= 100 AND abs(share - 0.05) > 0.1
UNION ALL SELECT alert_date, 'performance_degradation', 'high', accuracy FROM j WHERE pairs >= 50 AND accuracy < 0.85
UNION ALL SELECT alert_date, 'high_latency', 'medium', ms FROM j WHERE ms > 1000
"""
