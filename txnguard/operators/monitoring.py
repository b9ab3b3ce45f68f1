"""Monitoring queries over the prediction log, feedback and host telemetry.

Look-backs use an explicit ``as_of`` instead of the wall clock, so a query
gives the same answer whenever it runs. Newest-n panels are ordered limits
(each task keeps its own top n before the merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.columns import risk_level, safe_div, tagged
from ..functions.stats import exact_quantiles
from ..sources.tables import distinct_transactions, load_table, prediction_log
from .evaluation import PREDICTION_LABEL_JOIN_SQL, confusion, label_pairs, model_metrics, pairs_of
from .features import SCORE_END, TRAIN_CUTOFF, add_features_original

AS_OF = "2026-07-15 00:00:00"


def _ts(s: str):
    return F.to_timestamp(F.lit(s))


def _p(log: DataFrame):
    return F.col("fraud_probability").cast("double")


def _risk_counts(prefix: str = "", suffix: str = "_risk"):
    return [F.count_if(F.col("risk_level") == lvl).alias(f"{prefix}{lvl.lower()}{suffix}")
            for lvl in ("LOW", "MEDIUM", "HIGH")]


def dashboard(log: DataFrame, as_of: str = AS_OF) -> DataFrame:
    last_hour = F.col("prediction_timestamp") >= _ts(as_of) - F.expr("INTERVAL 1 HOUR")
    a = log.agg(F.count(F.lit(1)).alias("total_predictions"),
                F.count_if(F.col("is_fraud")).alias("fraud_predictions"),
                F.round(F.avg("fraud_probability"), 4).cast("double").alias("avg_fraud_probability"),
                F.round(F.avg("amount"), 2).cast("double").alias("avg_amount"),
                F.round(F.avg("processing_time_ms").cast("decimal(20,6)"), 2).cast("double")
                .alias("avg_processing_time_ms"),
                F.count_if(last_hour).alias("last_hour_predictions"),
                F.count_if(last_hour & F.col("is_fraud")).alias("last_hour_frauds"),
                *_risk_counts())
    a = a.withColumn("fraud_rate", safe_div(F.col("fraud_predictions"), F.col("total_predictions")))
    cols = ["total_predictions", "fraud_predictions", "fraud_rate", "avg_fraud_probability",
            "avg_amount", "avg_processing_time_ms", "last_hour_predictions", "last_hour_frauds",
            "low_risk", "medium_risk", "high_risk"]
    return a.select(*[F.coalesce(F.col(c), F.lit(0)).cast(a.schema[c].dataType).alias(c) for c in cols])


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline dashboard figures over the whole prediction log."""
    return dashboard(prediction_log(spark, data_dir))


def snapshot(log: DataFrame, as_of: str = AS_OF) -> DataFrame:
    t = F.col("prediction_timestamp")
    w = log.where((t >= _ts(as_of) - F.expr("INTERVAL 24 HOURS")) & (t < _ts(as_of)))
    a = w.agg(F.count(F.lit(1)).alias("total_predictions"),
              F.count_if(F.col("is_fraud")).alias("fraud_predictions"),
              F.avg(_p(w)).alias("avg_fraud_probability"),
              F.avg(F.col("amount").cast("double")).alias("avg_amount"),
              F.avg(F.col("processing_time_ms").cast("double")).alias("avg_processing_time_ms"),
              *_risk_counts(suffix="_risk_count"))
    a = a.where(F.col("total_predictions") > 0)
    return a.select("total_predictions", "fraud_predictions",
                    (F.col("fraud_predictions") / F.col("total_predictions")).alias("fraud_rate"),
                    "avg_fraud_probability", "avg_amount", "avg_processing_time_ms",
                    "low_risk_count", "medium_risk_count", "high_risk_count")


def recent(log: DataFrame, n: int = 50, hours: int | None = 24, as_of: str = AS_OF) -> DataFrame:
    t = F.col("prediction_timestamp")
    if hours is not None:
        log = log.where((t >= _ts(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")) & (t < _ts(as_of)))
    return log.orderBy(F.desc("prediction_timestamp"), F.desc("log_id")).limit(n)


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest predictions of the last 24 hours."""
    return recent(prediction_log(spark, data_dir)).select(
        "log_id", "transaction_id", "prediction_timestamp", "amount", "merchant_name", "category",
        "fraud_probability", "is_fraud", "risk_level", "processing_time_ms")


def series(log: DataFrame, unit: str = "hour") -> DataFrame:
    g = log.groupBy(F.date_trunc(unit, "prediction_timestamp").alias("bucket")).agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(F.col("is_fraud")).alias("frauds"),
        F.avg(_p(log)).alias("avg_fraud_probability"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"))
    return g.withColumn("fraud_pct", F.lit(100.0) * F.col("frauds") / F.col("predictions"))


def timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour counts, frauds, mean score, mean amount and fraud percentage."""
    return series(prediction_log(spark, data_dir), "hour")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean amount and mean score per risk level."""
    log = prediction_log(spark, data_dir)
    return log.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        F.avg(_p(log)).alias("avg_fraud_probability")).orderBy(F.desc("avg_fraud_probability"))


def _json_coord(field: str):
    return F.get_json_object("transaction_data", f"$.{field}").try_cast("double")


def fraud_alerts(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The newest flagged predictions with customer coordinates."""
    log = prediction_log(spark, data_dir).where(F.col("is_fraud"))
    return recent(log, n, hours=None).select(
        "log_id", "transaction_id", "prediction_timestamp", "amount", "merchant_name",
        "fraud_probability", _json_coord("lat").alias("lat"), _json_coord("long").alias("long"))


_COORDS = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType())])


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud alerts per exact customer coordinate pair, attached to each alert.
    Counted by aggregate and joined back, so a location holding a large share
    of alerts is split by the skew-aware join rather than sent to one task."""
    log = prediction_log(spark, data_dir).where(F.col("is_fraud") & F.col("transaction_data").isNotNull())
    alerts = log.select("transaction_id", F.from_json("transaction_data", _COORDS).alias("c")).select(
        "transaction_id", "c.lat", "c.long").where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    counts = alerts.groupBy("lat", "long").agg(F.count(F.lit(1)).alias("alerts_at_location"))
    return alerts.join(counts, ["lat", "long"]).select("transaction_id", "lat", "long", "alerts_at_location")


def fraud_rate_drift(spark: SparkSession, data_dir: str, expected: float = 0.05,
                     threshold: float = 0.1, minimum: int = 100) -> DataFrame:
    """Daily check of the flagged share against the expected rate."""
    log = prediction_log(spark, data_dir)
    g = log.groupBy(F.to_date("prediction_timestamp").alias("window_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("is_fraud").cast("double")).alias("flag_rate"))
    return g.withColumn("drift_detected", F.when(
        F.col("rows") >= minimum, F.abs(F.col("flag_rate") - expected) > threshold))


def drift_between(df: DataFrame, is_recent, value: str, groups=()) -> DataFrame:
    """min(1, (|Δmean| + |Δσ|)/2) with population σ per group; 0 if a side is empty."""
    v = F.col(value)
    g = df.groupBy(*groups).agg(
        F.avg(F.when(~is_recent, v)).alias("mean_baseline"), F.avg(F.when(is_recent, v)).alias("mean_recent"),
        F.stddev_pop(F.when(~is_recent, v)).alias("std_baseline"),
        F.stddev_pop(F.when(is_recent, v)).alias("std_recent"))
    raw = (F.abs(F.col("mean_recent") - F.col("mean_baseline"))
           + F.abs(F.col("std_recent") - F.col("std_baseline"))) / 2
    # least() skips nulls, so an empty side is caught before the cap.
    return g.withColumn("drift_score", F.when(raw.isNull(), F.lit(0.0)).otherwise(F.least(F.lit(1.0), raw)))


def score_drift(spark: SparkSession, data_dir: str, cut: str = "2026-07-08 00:00:00") -> DataFrame:
    """Score-distribution drift between a baseline and a recent period."""
    log = prediction_log(spark, data_dir).withColumn("p", F.col("fraud_probability").cast("double"))
    d = drift_between(log, F.col("prediction_timestamp") >= _ts(cut), "p")
    s = F.col("drift_score")
    return d.select("mean_baseline", "mean_recent", "std_baseline", "std_recent", "drift_score",
                    F.when(s > 0.2, "High").when(s > 0.1, "Moderate").otherwise("Low").alias("level"),
                    (s > 0.15).alias("retrain"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature drift between training-period and later rows, on min-max
    scaled model inputs."""
    from .training import minmax_values
    long = minmax_values(spark, data_dir, keep_time=True)
    t = F.col("trans_date_trans_time")
    long = long.where(t < _ts(SCORE_END)).where(F.col("value").isNotNull())
    d = drift_between(long, t >= _ts(TRAIN_CUTOFF), "value", ["feature"])
    s = F.col("drift_score")
    return d.select("feature", "drift_score",
                    F.when(s > 0.2, "High").when(s > 0.1, "Medium").otherwise("Low").alias("level"))


def latency(log: DataFrame, n: int = 1000, limit_ms: float = 1000.0) -> DataFrame:
    tot = log.agg(F.count(F.lit(1)).alias("total_predictions"),
                  F.count_if(F.col("is_fraud")).alias("flagged"), *_risk_counts(suffix="_risk"))
    tot = tot.withColumn("flag_rate", safe_div(F.col("flagged"), F.col("total_predictions")))
    newest = recent(log, n, hours=None).where(F.col("processing_time_ms").isNotNull())
    # at most n values, so the exact percentile aggregate is bounded here
    ms = F.col("processing_time_ms").cast("double")
    lat = newest.agg(F.round(F.avg(ms), 2).alias("avg_ms"), F.round(F.percentile(ms, 0.95), 2).alias("p95_ms"),
                     F.round(F.percentile(ms, 0.99), 2).alias("p99_ms")).first()
    return tot.select("total_predictions", "flagged", "flag_rate", "low_risk", "medium_risk", "high_risk",
                      F.lit(lat["avg_ms"]).cast("double").alias("avg_ms"),
                      F.lit(lat["p95_ms"]).cast("double").alias("p95_ms"),
                      F.lit(lat["p99_ms"]).cast("double").alias("p99_ms"),
                      (F.lit(lat["avg_ms"]).cast("double") > limit_ms).alias("degraded"))


def latency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and flag rate, and mean and tail latency of the newest 1000 predictions."""
    return latency(prediction_log(spark, data_dir))


def _clip01(c):
    """Clip to [0, 1], keeping null (greatest / least alone would turn it into 0)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def health(telemetry: DataFrame) -> DataFrame:
    t = telemetry.dropDuplicates(["sample_id"])
    t = t.select(F.explode(F.array("host", F.lit("ALL"))).alias("host"), "cpu_usage", "memory_usage",
                 "response_time")
    g = t.groupBy("host").agg(
        _clip01(1 - F.avg("cpu_usage") / 100).alias("cpu_score"),
        _clip01(1 - F.avg("memory_usage") / 100).alias("memory_score"),
        _clip01(1 - F.avg("response_time") / 1000).alias("response_score"),
        F.max("response_time").alias("max_response_time"))
    p95 = exact_quantiles(t, "response_time", [0.95], ["host"]).select(
        "host", F.col("value").alias("p95_response_time"))
    g = g.join(p95, "host", "left")
    return g.select("host", "cpu_score", "memory_score", "response_score",
                    ((F.col("cpu_score") + F.col("memory_score") + F.col("response_score")) / 3)
                    .alias("health_score"), "max_response_time", "p95_response_time")


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """System health per scoring host and overall."""
    return health(load_table(spark, data_dir, "service_telemetry"))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows for models whose accuracy, precision or latency breach the limits."""
    m = model_metrics(pairs_of(spark, data_dir)).select("model_version", "accuracy", "precision")
    log = prediction_log(spark, data_dir).withColumn(
        "model_version", F.coalesce("model_version", F.lit("unknown")))
    ms = log.groupBy("model_version").agg(F.avg(F.col("processing_time_ms").cast("double")).alias("response_ms"))
    j = m.join(ms, "model_version", "full")
    rules = [("accuracy", 0.95, "lt", "HIGH"), ("precision", 0.85, "lt", "MEDIUM"),
             ("response_ms", 100.0, "gt", "MEDIUM")]
    long = j.select("model_version", F.explode(tagged(
        [(r, F.col(r).cast("double"), t, op, sev) for r, t, op, sev in rules],
        ["metric", "value", "threshold", "op", "severity"])).alias("x")).select("model_version", "x.*")
    hit = F.when(F.col("op") == "lt", F.col("value") < F.col("threshold")).otherwise(
        F.col("value") > F.col("threshold"))
    return long.where(hit).select("model_version", "metric", "value", "threshold", "severity")


def recent_summary(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Total count, and frauds, mean score and latest time among the newest ten."""
    log = prediction_log(spark, data_dir)
    total = log.count()
    top = recent(log, n, hours=None)
    return top.agg(F.count_if(F.col("is_fraud")).alias("recent_frauds"),
                   F.avg(_p(top)).alias("recent_avg_probability"),
                   F.max("prediction_timestamp").alias("latest_time")).select(
        F.lit(total).cast("long").alias("total"), "recent_frauds", "recent_avg_probability", "latest_time")


def risk_decision(spark: SparkSession, data_dir: str, threshold: float = S.DECISION_THRESHOLD) -> DataFrame:
    """Re-derive decision, risk level and confidence from each logged score."""
    log = prediction_log(spark, data_dir)
    p = _p(log)
    lvl = risk_level(p)
    return log.select("transaction_id", (p > threshold).alias("predicted_fraud"), lvl.alias("risk_level"),
                      F.greatest(p, 1 - p).alias("confidence_score"),
                      ((p > threshold) == F.col("is_fraud")).alias("decision_matches_log"),
                      (lvl == F.col("risk_level")).alias("level_matches_log"))


def triage(p, flagged):
    return (F.when(p.isNull(), "ERROR").when(flagged | (p > 0.7), "FRAUD")
            .when(p > 0.3, "SUSP").otherwise("NORM"))


def triage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console triage status FRAUD, SUSP, NORM or ERROR per logged prediction."""
    log = prediction_log(spark, data_dir)
    return log.select("transaction_id", triage(_p(log), F.coalesce(F.col("is_fraud"), F.lit(False)))
                      .alias("status"))


# Reference SQL (DuckDB dialect) stating what some monitoring queries return;
# tests run each over the same parquet tables and compare with the Spark result.

RISK_DISTRIBUTION_SQL = """
SELECT risk_level, count(*) AS count, avg(amount) AS avg_amount,
       avg(fraud_probability) AS avg_fraud_probability
FROM prediction_log GROUP BY risk_level
"""

TIMESERIES_SQL = """
SELECT date_trunc('hour', prediction_timestamp) AS bucket, count(*) AS predictions,
       count(*) FILTER (WHERE is_fraud) AS frauds, avg(fraud_probability) AS avg_fraud_probability,
       avg(amount) AS avg_amount, 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_pct
FROM prediction_log GROUP BY 1
"""

FRAUD_RATE_DRIFT_SQL = """
SELECT CAST(prediction_timestamp AS DATE) AS window_date, count(*) AS rows,
       avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) AS flag_rate,
       CASE WHEN count(*) >= 100 THEN abs(avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) - 0.05) > 0.1 END
           AS drift_detected
FROM prediction_log GROUP BY 1
"""

ALERT_HOTSPOTS_SQL = """
WITH a AS (
  SELECT transaction_id, CAST(json_extract(transaction_data, '$.lat') AS DOUBLE) AS lat,
         CAST(json_extract(transaction_data, '$.long') AS DOUBLE) AS long
  FROM prediction_log
  WHERE is_fraud AND transaction_data IS NOT NULL AND json_valid(transaction_data)
    AND json_type(transaction_data, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(transaction_data, '$.long') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT transaction_id, lat, long, count(*) OVER (PARTITION BY lat, long) AS alerts_at_location FROM a
"""

DASHBOARD_METRICS_SQL = """
SELECT count(*) AS total_predictions, count(*) FILTER (WHERE is_fraud) AS fraud_predictions,
       coalesce(count(*) FILTER (WHERE is_fraud) / count(*), 0) AS fraud_rate,
       coalesce(round(avg(fraud_probability::DOUBLE), 4), 0) AS avg_fraud_probability,
       coalesce(round(avg(amount::DOUBLE), 2), 0) AS avg_amount,
       coalesce(round(avg(processing_time_ms::DOUBLE), 2), 0) AS avg_processing_time_ms,
       count(*) FILTER (WHERE prediction_timestamp >= TIMESTAMPTZ '2026-07-14 23:00:00+00')
           AS last_hour_predictions,
       count(*) FILTER (WHERE prediction_timestamp >= TIMESTAMPTZ '2026-07-14 23:00:00+00' AND is_fraud)
           AS last_hour_frauds,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk
FROM prediction_log
"""

RISK_DECISION_SQL = """
WITH d AS (
  SELECT transaction_id, fraud_probability::DOUBLE AS p, is_fraud, risk_level AS logged_level
  FROM prediction_log)
SELECT transaction_id, p > 0.5 AS predicted_fraud,
       CASE WHEN p < 0.3 THEN 'LOW' WHEN p < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       greatest(p, 1 - p) AS confidence_score,
       (p > 0.5) = is_fraud AS decision_matches_log,
       (CASE WHEN p < 0.3 THEN 'LOW' WHEN p < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END) = logged_level
           AS level_matches_log
FROM d
"""

TRIAGE_STATUS_SQL = """
SELECT transaction_id,
       CASE WHEN fraud_probability IS NULL THEN 'ERROR'
            WHEN is_fraud OR fraud_probability > 0.7 THEN 'FRAUD'
            WHEN fraud_probability > 0.3 THEN 'SUSP' ELSE 'NORM' END AS status
FROM prediction_log
"""

RECENT_PREDICTIONS_SQL = """
SELECT log_id, transaction_id, prediction_timestamp, amount, merchant_name, category, fraud_probability,
       is_fraud, risk_level, processing_time_ms
FROM prediction_log
WHERE prediction_timestamp >= TIMESTAMPTZ '2026-07-14 00:00:00+00'
  AND prediction_timestamp < TIMESTAMPTZ '2026-07-15 00:00:00+00'
ORDER BY prediction_timestamp DESC, log_id DESC LIMIT 50
"""

FRAUD_ALERTS_SQL = """
SELECT log_id, transaction_id, prediction_timestamp, amount, merchant_name, fraud_probability,
       CASE WHEN json_valid(transaction_data)
            THEN TRY_CAST(json_extract_string(transaction_data, '$.lat') AS DOUBLE) END AS lat,
       CASE WHEN json_valid(transaction_data)
            THEN TRY_CAST(json_extract_string(transaction_data, '$.long') AS DOUBLE) END AS long
FROM prediction_log WHERE is_fraud
ORDER BY prediction_timestamp DESC, log_id DESC LIMIT 200
"""

LATENCY_METRICS_SQL = """
WITH recent AS (SELECT processing_time_ms FROM prediction_log
                ORDER BY prediction_timestamp DESC, log_id DESC LIMIT 1000),
r AS (SELECT round(avg(processing_time_ms), 2) AS avg_ms,
             round(quantile_cont(processing_time_ms, 0.95), 2) AS p95_ms,
             round(quantile_cont(processing_time_ms, 0.99), 2) AS p99_ms FROM recent)
SELECT count(*) AS total_predictions, count(*) FILTER (WHERE is_fraud) AS flagged,
       count(*) FILTER (WHERE is_fraud) / count(*) AS flag_rate,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk,
       any_value(r.avg_ms) AS avg_ms, any_value(r.p95_ms) AS p95_ms, any_value(r.p99_ms) AS p99_ms,
       any_value(r.avg_ms) > 1000 AS degraded
FROM prediction_log, r
"""

RECENT_SUMMARY_SQL = """
WITH top AS (SELECT * FROM prediction_log ORDER BY prediction_timestamp DESC, log_id DESC LIMIT 10)
SELECT (SELECT count(*) FROM prediction_log) AS total, count(*) FILTER (WHERE is_fraud) AS recent_frauds,
       avg(fraud_probability) AS recent_avg_probability, max(prediction_timestamp) AS latest_time
FROM top
"""

THRESHOLD_ALERTS_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
m AS (SELECT coalesce(model_version, 'unknown') AS model_version,
             avg(CASE WHEN predicted_fraud = actual_fraud THEN 1.0 ELSE 0.0 END) AS accuracy,
             CASE WHEN count(*) FILTER (WHERE predicted_fraud) = 0 THEN 0
                  ELSE count(*) FILTER (WHERE predicted_fraud AND actual_fraud)
                       / count(*) FILTER (WHERE predicted_fraud) END AS precision
      FROM pairs GROUP BY 1),
r AS (SELECT coalesce(model_version, 'unknown') AS model_version, avg(processing_time_ms) AS response_ms
      FROM prediction_log GROUP BY 1),
j AS (SELECT * FROM m FULL JOIN r USING (model_version))
SELECT model_version, 'accuracy' AS metric, accuracy AS value, 0.95 AS threshold, 'HIGH' AS severity
FROM j WHERE accuracy < 0.95
UNION ALL SELECT model_version, 'precision', precision, 0.85, 'MEDIUM' FROM j WHERE precision < 0.85
UNION ALL SELECT model_version, 'response_ms', response_ms, 100.0, 'MEDIUM' FROM j WHERE response_ms > 100
"""

HEALTH_SCORE_SQL = """
WITH t AS (SELECT DISTINCT * FROM service_telemetry),
h AS (SELECT host, cpu_usage, memory_usage, response_time FROM t
      UNION ALL SELECT 'ALL', cpu_usage, memory_usage, response_time FROM t),
g AS (SELECT host, 1 - avg(cpu_usage) / 100 AS c, 1 - avg(memory_usage) / 100 AS m, 1 - avg(response_time) / 1000 AS r,
             max(response_time) AS max_response_time, quantile_cont(response_time, 0.95) AS p95_response_time
      FROM h GROUP BY host),
s AS (SELECT host, CASE WHEN c IS NULL THEN NULL ELSE least(greatest(c, 0.0), 1.0) END AS cpu_score,
             CASE WHEN m IS NULL THEN NULL ELSE least(greatest(m, 0.0), 1.0) END AS memory_score,
             CASE WHEN r IS NULL THEN NULL ELSE least(greatest(r, 0.0), 1.0) END AS response_score,
             max_response_time, p95_response_time FROM g)
SELECT host, cpu_score, memory_score, response_score, (cpu_score + memory_score + response_score) / 3 AS health_score,
       max_response_time, p95_response_time FROM s
"""

SCORE_DRIFT_SQL = """
WITH g AS (
  SELECT avg(fraud_probability::DOUBLE) FILTER (WHERE prediction_timestamp < TIMESTAMPTZ '2026-07-08 00:00:00+00')
             AS mean_baseline,
         avg(fraud_probability::DOUBLE) FILTER (WHERE prediction_timestamp >= TIMESTAMPTZ '2026-07-08 00:00:00+00')
             AS mean_recent,
         stddev_pop(fraud_probability::DOUBLE) FILTER (WHERE prediction_timestamp < TIMESTAMPTZ '2026-07-08 00:00:00+00')
             AS std_baseline,
         stddev_pop(fraud_probability::DOUBLE) FILTER (WHERE prediction_timestamp >= TIMESTAMPTZ '2026-07-08 00:00:00+00')
             AS std_recent
  FROM prediction_log),
d AS (SELECT *, CASE WHEN mean_recent IS NULL OR mean_baseline IS NULL THEN 0.0 ELSE
                  least(1.0, (abs(mean_recent - mean_baseline) + abs(std_recent - std_baseline)) / 2) END AS drift_score
      FROM g)
SELECT mean_baseline, mean_recent, std_baseline, std_recent, drift_score,
       CASE WHEN drift_score > 0.2 THEN 'High' WHEN drift_score > 0.1 THEN 'Moderate' ELSE 'Low' END AS level,
       drift_score > 0.15 AS retrain
FROM d
"""
