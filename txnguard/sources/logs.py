"""The stored result tables: prediction log, masked log, daily statistics,
dashboard snapshot, alert log and evaluation history.

Stores are parquet folders. Upserts replace whole date partitions with
dynamic partition overwrite and never overwrite a path that is being read,
so rerunning a sink changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import risk_level
from ..schema import RECORD_SCHEMA
from ..session import glob_exists, shared_dir

LOG_COLUMNS = ["transaction_id", "prediction_timestamp", "amount", "merchant_name", "category",
               "customer_location", "merchant_location", "fraud_probability", "is_fraud", "risk_level",
               "confidence_score", "model_version", "processing_time_ms", "transaction_data"]


def store_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of a stored table in the shared folder; ``source`` (the input
    folder it is derived from) keeps stores of different inputs apart."""
    if source is not None:
        import hashlib
        name = f"{name}-{hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]}"
    return os.path.join(shared_dir(spark), "stores", name)


def _exists(spark: SparkSession, path: str) -> bool:
    return glob_exists(spark, os.path.join(path, "[!._]*"))


def log_rows(txn: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Prediction-log rows from scored transactions (``transaction_id``,
    ``txn`` struct of record fields, ``fraud_probability``, ``model_version``,
    ``prediction_timestamp``)."""
    p = F.round(F.col("fraud_probability"), 4)
    t = F.col("txn")
    return txn.select(
        "transaction_id", "prediction_timestamp",
        F.round(t.amt, 2).cast("decimal(10,2)").alias("amount"),
        t.merchant.alias("merchant_name"), t.category.alias("category"),
        F.concat_ws(", ", t.city, t.state).alias("customer_location"),
        F.concat_ws(", ", F.format_string("%.6f", t.merch_lat), F.format_string("%.6f", t.merch_long))
        .alias("merchant_location"),
        p.cast("decimal(5,4)").alias("fraud_probability"), (p > threshold).alias("is_fraud"),
        risk_level(p).alias("risk_level"), F.greatest(p, 1 - p).cast("decimal(5,4)").alias("confidence_score"),
        "model_version", F.col("processing_time_ms").cast("int").alias("processing_time_ms"),
        F.col("transaction_data"))


def masked(log: DataFrame) -> DataFrame:
    """Masked copy of the log: last four card digits and a joined name only."""
    rec = F.from_json("transaction_data", RECORD_SCHEMA)
    t = log.withColumn("_t", rec)
    cc = F.col("_t.cc_num")
    return t.select(
        "transaction_id", F.col("prediction_timestamp").alias("timestamp"),
        F.when(cc.isNotNull(), F.substring(cc, -4, 4)).alias("cc_last4"),
        F.col("merchant_name").alias("merchant"), "category", "amount",
        F.when(F.col("_t.first").isNotNull() & F.col("_t.last").isNotNull(),
               F.concat_ws(" ", "_t.first", "_t.last")).alias("customer_name"),
        F.col("_t.gender").alias("gender"), F.col("_t.city").alias("city"), F.col("_t.state").alias("state"),
        F.col("fraud_probability").cast("decimal(8,6)").alias("fraud_probability"), "is_fraud", "risk_level",
        F.coalesce(F.col("processing_time_ms"), F.lit(0)).cast("decimal(8,2)").alias("processing_time_ms"))


def sink_masked_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked copy of the prediction log, appended to the masked-log table."""
    from .tables import prediction_log
    out = masked(prediction_log(spark, data_dir))
    path = store_path(spark, "masked_log", data_dir)
    done = spark.read.parquet(path).select("transaction_id") if _exists(spark, path) else None
    new = out if done is None else out.join(done, "transaction_id", "left_anti")
    new.write.mode("append").parquet(path)
    return out


DAILY_COLUMNS = ["stat_date", "total_transactions", "total_frauds", "fraud_rate", "avg_amount",
                 "avg_processing_time_ms"]


def daily_from_log(log: DataFrame) -> DataFrame:
    g = log.groupBy(F.to_date("prediction_timestamp").alias("stat_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud")).alias("f"),
        F.avg("amount").alias("a"), F.avg(F.col("processing_time_ms").cast("decimal(20,6)")).alias("ms"))
    return g.select("stat_date", F.col("n").cast("int").alias("total_transactions"),
                    F.col("f").cast("int").alias("total_frauds"),
                    F.round(F.col("f").cast("decimal(20,10)") / F.col("n"), 4).cast("decimal(5,4)").alias("fraud_rate"),
                    F.round("a", 2).cast("decimal(10,2)").alias("avg_amount"),
                    F.round("ms", 0).cast("int").alias("avg_processing_time_ms"))


def latest_daily(stored: DataFrame) -> DataFrame:
    """One stored row per date: the one with the latest last_updated."""
    w = Window.partitionBy("stat_date").orderBy(F.desc("last_updated"))
    return stored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed daily statistics into the stored daily table, one row
    per date. The store is partitioned by date and seeded once from the given
    table; each run overwrites only the date partitions present in the log
    (dynamic partition overwrite), so rerunning changes nothing."""
    from .tables import load_table, prediction_log
    path = store_path(spark, "daily_statistics", data_dir)
    stored = load_table(spark, data_dir, "daily_statistics")
    if not _exists(spark, path):
        stored.write.partitionBy("stat_date").parquet(path)
    fresh = daily_from_log(prediction_log(spark, data_dir)).withColumn("last_updated", F.current_timestamp())
    (fresh.select(*stored.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stat_date").parquet(path))
    return latest_daily(spark.read.parquet(path)).select(*DAILY_COLUMNS)


def purge(log: DataFrame, as_of: str = "2026-07-15 00:00:00", days: int = 7) -> tuple[DataFrame, int]:
    """Rows kept by the retention rule and the number deleted."""
    cut = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {int(days)} DAYS")
    deleted = log.agg(F.count_if(F.col("prediction_timestamp") < cut).alias("d")).first()["d"]
    return log.where(F.col("prediction_timestamp") >= cut), int(deleted)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction-log rows left after dropping those older than seven days;
    the kept rows are written as a new version of the stored log."""
    from .tables import prediction_log
    kept, deleted = purge(prediction_log(spark, data_dir))
    path = store_path(spark, "prediction_log_retained", data_dir)
    kept.write.mode("overwrite").parquet(path)
    spark.conf.set("txnguard.retention.deleted", str(deleted))
    return spark.read.parquet(path)


def metrics_snapshot_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-24-hour dashboard snapshot, stored unless the window is empty."""
    from ..operators.monitoring import snapshot
    from .tables import prediction_log
    snap = snapshot(prediction_log(spark, data_dir))
    rows = snap.collect()
    if rows:
        spark.createDataFrame(rows, snap.schema).write.mode("overwrite").parquet(
            store_path(spark, "dashboard_snapshot", data_dir))
    return spark.createDataFrame(rows, snap.schema)


# Reference SQL (DuckDB dialect) for the log maintenance queries.

RETENTION_PURGE_SQL = """
SELECT * FROM prediction_log WHERE prediction_timestamp >= TIMESTAMPTZ '2026-07-08 00:00:00+00'
"""

METRICS_SNAPSHOT_24H_SQL = """
SELECT count(*) AS total_predictions, count(*) FILTER (WHERE is_fraud) AS fraud_predictions,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate,
       avg(fraud_probability) AS avg_fraud_probability, avg(amount) AS avg_amount,
       avg(processing_time_ms) AS avg_processing_time_ms,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk_count,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk_count,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_count
FROM prediction_log
WHERE prediction_timestamp >= TIMESTAMPTZ '2026-07-14 00:00:00+00'
  AND prediction_timestamp < TIMESTAMPTZ '2026-07-15 00:00:00+00'
HAVING count(*) > 0
"""

DAILY_STATS_UPSERT_SQL = """
WITH r AS (
  SELECT CAST(prediction_timestamp AS DATE) AS stat_date, CAST(count(*) AS INTEGER) AS total_transactions,
         CAST(count(*) FILTER (WHERE is_fraud) AS INTEGER) AS total_frauds,
         CAST(round(count(*) FILTER (WHERE is_fraud) / count(*), 4) AS DECIMAL(5, 4)) AS fraud_rate,
         CAST(round(avg(amount), 2) AS DECIMAL(10, 2)) AS avg_amount,
         CAST(round(avg(processing_time_ms)) AS INTEGER) AS avg_processing_time_ms
  FROM prediction_log GROUP BY 1),
s AS (
  SELECT stat_date, total_transactions, total_frauds, fraud_rate, avg_amount, avg_processing_time_ms,
         row_number() OVER (PARTITION BY stat_date ORDER BY last_updated DESC) AS rn
  FROM daily_statistics WHERE stat_date NOT IN (SELECT stat_date FROM r))
SELECT * FROM r
UNION ALL
SELECT stat_date, total_transactions, total_frauds, fraud_rate, avg_amount, avg_processing_time_ms FROM s WHERE rn = 1
"""

SINK_MASKED_LOG_SQL = """
WITH t AS (
  SELECT *, json_valid(transaction_data) AS ok FROM prediction_log),
j AS (
  SELECT *, CASE WHEN ok THEN json_extract_string(transaction_data, '$.cc_num') END AS cc,
         CASE WHEN ok THEN json_extract_string(transaction_data, '$.first') END AS first_name,
         CASE WHEN ok THEN json_extract_string(transaction_data, '$.last') END AS last_name,
         CASE WHEN ok THEN json_extract_string(transaction_data, '$.gender') END AS g,
         CASE WHEN ok THEN json_extract_string(transaction_data, '$.city') END AS c,
         CASE WHEN ok THEN json_extract_string(transaction_data, '$.state') END AS s
  FROM t)
SELECT transaction_id, prediction_timestamp AS timestamp, right(cc, 4) AS cc_last4, merchant_name AS merchant,
       category, amount, first_name || ' ' || last_name AS customer_name, g AS gender, c AS city, s AS state,
       CAST(fraud_probability AS DECIMAL(8, 6)) AS fraud_probability, is_fraud, risk_level,
       CAST(coalesce(processing_time_ms, 0) AS DECIMAL(8, 2)) AS processing_time_ms
FROM j
"""
