"""The input of the next training run: the labelled history and the live
transactions whose outcome has been confirmed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.evaluation import PREDICTION_LABEL_JOIN_SQL, resolved_labels
from ..session import current_table, materialize, publish_table
from ..sources.logs import store_path
from ..sources.tables import fraud_feedback, prediction_log, transactions
from ..streaming.ingest import REQUIRED, check_transactions, record_fields


def checked_outcomes(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Logged predictions with a confirmed outcome: log_id, transaction_id,
    transaction_data, actual_fraud, ``reason`` (the first check that the logged
    transaction fails, else null) and ``txn`` (its typed fields)."""
    rows = log.select("log_id", "transaction_id", "transaction_data") \
        .join(resolved_labels(feedback).drop("reported_at"), "transaction_id")
    checked = check_transactions(rows.withColumn("_txn", F.try_parse_json("transaction_data")))
    return checked.select("log_id", "transaction_id", "transaction_data", "actual_fraud",
                          F.col("_txn_reason").alias("reason"), F.struct(*record_fields(F.col("_txn"))).alias("txn"))


def confirmed_rows(outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """The outcomes as rows like those of ``history``, each transaction once and
    only if ``history`` doesn't have it."""
    fresh = materialize(outcomes.groupBy("transaction_id").agg(
        F.min_by(F.struct("actual_fraud", "txn"), "log_id").alias("r")).select("transaction_id", "r.*"))
    # The history is only searched for the few new ids; none of its rows is shuffled while those are small.
    known = history.select(F.col("trans_num").alias("transaction_id")) \
        .join(fresh.select("transaction_id"), "transaction_id", "left_semi")
    return fresh.join(known, "transaction_id", "left_anti") \
        .select("txn.*", F.col("transaction_id").alias("trans_num"),
                F.unix_seconds("txn.trans_date_trans_time").alias("unix_time"),
                F.col("actual_fraud").cast("int").alias("is_fraud"), F.lit("feedback").alias("source"))


def retraining_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extended training table as a new version and return it.

    It is built from the tables each time, so a run with new feedback adds no
    transaction twice. Confirmed predictions whose logged transaction fails the
    checks of incoming messages go to the table ``retraining_rejected``.
    """
    history = transactions(spark, data_dir)
    outcomes = materialize(checked_outcomes(prediction_log(spark, data_dir), fraud_feedback(spark, data_dir)))
    outcomes.where("reason IS NOT NULL").drop("txn").write.mode("overwrite").parquet(
        store_path(spark, "retraining_rejected", data_dir))
    added = confirmed_rows(outcomes.where("reason IS NULL"), history)
    path = store_path(spark, "retraining_set", data_dir)
    publish_table(history.withColumn("source", F.lit("history")).unionByName(added, allowMissingColumns=True), path)
    return current_table(spark, path)


# Reference SQL (DuckDB dialect).
_NUMBER = "CASE WHEN regexp_full_match(txn->>'$.{0}', '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') " \
          "THEN CAST(txn->>'$.{0}' AS DOUBLE) END"
_TEXTS = ["cc_num", "merchant", "category", "first", "last", "gender", "street", "city", "state", "zip", "job",
          "merch_zipcode"]
RETRAINING_SET_SQL = f"""
WITH l AS (SELECT log_id, transaction_id, CASE WHEN json_valid(transaction_data) THEN CAST(transaction_data AS JSON) END AS txn,
                  actual_fraud
           FROM prediction_log JOIN (SELECT DISTINCT transaction_id, actual_fraud FROM ({PREDICTION_LABEL_JOIN_SQL}))
           USING (transaction_id)),
f AS (SELECT log_id, transaction_id, actual_fraud, {", ".join(f"txn->>'$.{c}' AS {c}" for c in _TEXTS)},
             {", ".join(f"{_NUMBER.format(c)} AS {c}" for c in ("amt", "lat", "long", "merch_lat", "merch_long"))},
             CAST(txn->>'$.city_pop' AS BIGINT) AS city_pop, CAST(try_strptime(txn->>'$.dob', '%Y-%m-%d') AS DATE) AS dob,
             CAST(try_strptime(txn->>'$.trans_date_trans_time', '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS trans_date_trans_time
      FROM l WHERE json_type(txn) = 'OBJECT' AND {" AND ".join(f"txn->>'$.{c}' IS NOT NULL" for c in REQUIRED)}),
v AS (SELECT * FROM f WHERE amt > 0 AND trans_date_trans_time IS NOT NULL AND lat BETWEEN -90 AND 90
        AND merch_lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND merch_long BETWEEN -180 AND 180
        AND transaction_id NOT IN (SELECT trans_num FROM card_transactions)
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY log_id) = 1)
SELECT *, 'history' AS source FROM card_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (log_id, transaction_id, actual_fraud), transaction_id AS trans_num,
       CAST(epoch(trans_date_trans_time) AS BIGINT) AS unix_time, CAST(actual_fraud AS INTEGER) AS is_fraud, 'feedback' AS source
FROM v
"""
