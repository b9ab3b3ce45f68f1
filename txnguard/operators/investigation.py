"""Work for fraud investigators: cases of flagged predictions, purchases too far
apart to be one person's, and whether decisions burden some card holders more.

A card may hold a large share of all rows. Its rows are therefore reduced to one
summary a day before a window looks at the whole card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.logs import store_path
from ..sources.tables import distinct_transactions, fraud_feedback, prediction_log
from .evaluation import PREDICTION_LABEL_JOIN_SQL, resolved_labels
from .reports import age_group


def _day(ts: str) -> Column:
    """Day of a time as a number: 24 hours in any time zone."""
    return F.floor(F.unix_seconds(ts) / 86400)


def fast_moves(df: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Pairs of a card's consecutive purchases at merchants too far apart for ``max_kmh``.

    Purchases follow each other by time, then ``record_index``. Rows without a
    card number or a valid merchant position take no part.
    """
    rows = df.where(F.col("cc_num").isNotNull() & F.col("merch_lat").between(-90, 90)
                    & F.col("merch_long").between(-180, 180)).select(
        "cc_num", _day("trans_date_trans_time").alias("day"),
        F.struct("trans_date_trans_time", "record_index", "merch_lat", "merch_long", "is_fraud").alias("later"))
    in_day = Window.partitionBy("cc_num", "day").orderBy("later")
    within = rows.select("cc_num", "later", F.lag("later").over(in_day).alias("earlier"))
    # The first purchase of a day follows the last one of the card's day before.
    days = rows.groupBy("cc_num", "day").agg(F.min("later").alias("later"), F.max("later").alias("last"))
    across = days.select("cc_num", "later", F.lag("last").over(Window.partitionBy("cc_num").orderBy("day"))
                         .alias("earlier"))
    hours = C.hours_between("later.trans_date_trans_time", "earlier.trans_date_trans_time")
    km = C.haversine_km("earlier.merch_lat", "earlier.merch_long", "later.merch_lat", "later.merch_long")
    return within.unionByName(across).where(F.col("earlier").isNotNull()).select(
        F.col("later.record_index").alias("record_index"), F.col("earlier.record_index").alias("previous_record_index"),
        "cc_num", hours.alias("hours"), km.alias("km"), F.col("later.is_fraud").alias("is_fraud"),
        F.col("earlier.is_fraud").alias("previous_is_fraud")).where(F.col("km") > max_kmh * F.col("hours"))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive purchases of one card that no traveller can have made."""
    return fast_moves(distinct_transactions(spark, data_dir))


def _field(name: str) -> Column:
    """A text field of the logged transaction; null where it or the object is missing."""
    return F.try_variant_get(F.col("_txn"), f"$.{name}", "string")


def with_card(log: DataFrame) -> DataFrame:
    """The log with the card number of each logged transaction as ``cc_num``."""
    return log.withColumn("_txn", F.try_parse_json("transaction_data")).withColumn("cc_num", _field("cc_num")) \
        .drop("_txn")


def cases(alerts: DataFrame, feedback: DataFrame, gap_hours: int = 24) -> DataFrame:
    """One row per case: a card's alerts of which each comes at most ``gap_hours``
    after the one before. Alerts of one day always belong together,
    so ``gap_hours`` is 24 or more."""
    if gap_hours < 24:
        raise ValueError("gap_hours must be at least 24")
    outcome = F.col("actual_fraud")
    days = alerts.join(resolved_labels(feedback).drop("reported_at"), "transaction_id", "left") \
        .groupBy("cc_num", _day("prediction_timestamp").alias("day")).agg(
            F.min("prediction_timestamp").alias("first"), F.max("prediction_timestamp").alias("last"),
            F.count("*").alias("alerts"), F.sum("amount").alias("amount"),
            F.max("fraud_probability").alias("max_probability"), F.count_if(outcome).alias("confirmed_frauds"),
            F.count_if(~outcome).alias("false_alarms"), F.count_if(outcome.isNull()).alias("unresolved"))
    by_day = Window.partitionBy("cc_num").orderBy("day")
    opens = F.col("first") > F.lag("last").over(by_day) + F.expr(f"INTERVAL {int(gap_hours)} HOURS")
    return days.withColumn("_opens", C.flag(opens)).withColumn("_case", F.sum("_opens").over(by_day)) \
        .groupBy("cc_num", "_case").agg(
            F.min("first").alias("opened_at"), F.max("last").alias("last_alert_at"), F.sum("alerts").alias("alerts"),
            F.sum("amount").cast("decimal(20,2)").alias("amount"), F.max("max_probability").alias("max_probability"),
            *[F.sum(c).alias(c) for c in ("confirmed_frauds", "false_alarms", "unresolved")]).drop("_case")


def investigation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged predictions as cases, one per card and burst; flagged rows without
    a card number are written to the table ``alerts_without_card``."""
    flagged = with_card(prediction_log(spark, data_dir).where("is_fraud"))
    flagged.where("cc_num IS NULL").drop("cc_num").write.mode("overwrite").parquet(
        store_path(spark, "alerts_without_card", data_dir))
    return cases(flagged.where("cc_num IS NOT NULL"), fraud_feedback(spark, data_dir))


def group_rates(log: DataFrame, feedback: DataFrame, as_of: str = "2026-07-15") -> DataFrame:
    """Flag, false-alarm and miss rates by gender, state and age group of the card
    holder; ``unknown`` where the logged transaction doesn't tell."""
    birth = F.try_to_date(_field("dob"), "yyyy-MM-dd")
    groups = {"gender": C.norm_upper(_field("gender")), "state": C.norm_upper(_field("state")),
              "age_group": age_group(C.age_in_days_years(birth, as_of))}
    rows = log.select("transaction_id", "is_fraud", F.try_parse_json("transaction_data").alias("_txn")) \
        .select("transaction_id", "is_fraud", *[
            F.coalesce(F.nullif(value, F.lit("")), F.lit("unknown")).alias(name) for name, value in groups.items()]) \
        .join(resolved_labels(feedback).drop("reported_at"), "transaction_id", "left")
    flagged, fraud = F.col("is_fraud"), F.col("actual_fraud")
    # Counts per combination of groups first: each row is counted once, not once per dimension.
    counts = {"n": F.count("*"), "flagged": F.count_if(flagged), "confirmed_legit": F.count_if(~fraud),
              "false_alarms": F.count_if(~fraud & flagged), "confirmed_frauds": F.count_if(fraud),
              "missed_frauds": F.count_if(fraud & ~flagged)}
    totals = rows.groupBy(*groups).agg(*[count.alias(name) for name, count in counts.items()]) \
        .select(F.explode(C.tagged([(name, F.col(name)) for name in groups], ["dimension", "value"])).alias("d"), *counts) \
        .groupBy("d.dimension", "d.value").agg(*[F.sum(name).alias(name) for name in counts])
    whole = Window.partitionBy("dimension")
    log_rate = F.sum("flagged").over(whole) / F.sum("n").over(whole)
    return totals.withColumn("flag_rate", F.col("flagged") / F.col("n")).select(
        "dimension", "value", "n", "flagged", "flag_rate",
        F.try_divide("flag_rate", log_rate).alias("flag_rate_ratio"), "confirmed_legit", "false_alarms",
        F.try_divide("false_alarms", "confirmed_legit").alias("false_alarm_rate"), "confirmed_frauds", "missed_frauds",
        F.try_divide("missed_frauds", "confirmed_frauds").alias("miss_rate"))


def decision_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the live service flags, wrongly flags and misses each group of card holders."""
    return group_rates(prediction_log(spark, data_dir), fraud_feedback(spark, data_dir))


# Reference SQL (DuckDB dialect).

IMPOSSIBLE_TRAVEL_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions
           WHERE cc_num IS NOT NULL AND merch_lat BETWEEN -90 AND 90 AND merch_long BETWEEN -180 AND 180),
p AS (SELECT record_index, cc_num, is_fraud, merch_lat AS lat2, merch_long AS long2, trans_date_trans_time AS ts,
             lag(record_index) OVER w AS previous_record_index, lag(is_fraud) OVER w AS previous_is_fraud,
             lag(merch_lat) OVER w AS lat1, lag(merch_long) OVER w AS long1, lag(trans_date_trans_time) OVER w AS before
      FROM t WINDOW w AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, record_index)),
k AS (SELECT *, (epoch_us(ts) - epoch_us(before)) / 3.6e9 AS hours,
             2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(lat2 - lat1) / 2), 2)
               + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(long2 - long1) / 2), 2)))) AS km
      FROM p WHERE previous_record_index IS NOT NULL)
SELECT record_index, previous_record_index, cc_num, hours, km, is_fraud, previous_is_fraud FROM k WHERE km > 1000 * hours
"""

_LABELLED_LOG_SQL = f"""
SELECT l.*, CASE WHEN json_valid(transaction_data) THEN CAST(transaction_data AS JSON) END AS txn, r.actual_fraud
FROM prediction_log l
LEFT JOIN (SELECT DISTINCT transaction_id, actual_fraud FROM ({PREDICTION_LABEL_JOIN_SQL})) r USING (transaction_id)
"""

INVESTIGATION_CASES_SQL = f"""
WITH a AS (SELECT *, txn->>'$.cc_num' AS cc_num FROM ({_LABELLED_LOG_SQL}) WHERE is_fraud),
g AS (SELECT *, prediction_timestamp > lag(prediction_timestamp) OVER w + INTERVAL 24 HOURS AS opens
      FROM a WHERE cc_num IS NOT NULL WINDOW w AS (PARTITION BY cc_num ORDER BY prediction_timestamp, log_id)),
c AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY cc_num ORDER BY prediction_timestamp, log_id) AS nr FROM g)
SELECT cc_num, min(prediction_timestamp) AS opened_at, max(prediction_timestamp) AS last_alert_at, count(*) AS alerts,
       sum(amount) AS amount, max(fraud_probability) AS max_probability,
       count(*) FILTER (WHERE actual_fraud) AS confirmed_frauds, count(*) FILTER (WHERE NOT actual_fraud) AS false_alarms,
       count(*) FILTER (WHERE actual_fraud IS NULL) AS unresolved
FROM c GROUP BY cc_num, nr
"""

DECISION_FAIRNESS_SQL = f"""
WITH t AS (SELECT *, upper(regexp_replace(txn->>'$.gender', '^\\s+|\\s+$', '', 'g')) AS gender,
                  upper(regexp_replace(txn->>'$.state', '^\\s+|\\s+$', '', 'g')) AS state,
                  date_diff('day', CAST(try_strptime(txn->>'$.dob', '%Y-%m-%d') AS DATE), DATE '2026-07-15') / 365.25 AS age
           FROM ({_LABELLED_LOG_SQL})),
d AS (SELECT 'gender' AS dimension, gender AS value, is_fraud, actual_fraud FROM t
      UNION ALL SELECT 'state', state, is_fraud, actual_fraud FROM t
      UNION ALL SELECT 'age_group', CASE WHEN age <= 0 OR age > 100 THEN NULL WHEN age <= 25 THEN '18-25'
                                         WHEN age <= 35 THEN '26-35' WHEN age <= 50 THEN '36-50'
                                         WHEN age <= 65 THEN '51-65' WHEN age > 65 THEN '65+' END,
                       is_fraud, actual_fraud FROM t),
g AS (SELECT dimension, coalesce(nullif(value, ''), 'unknown') AS value, count(*) AS n,
             count(*) FILTER (WHERE is_fraud) AS flagged,
             count(*) FILTER (WHERE NOT actual_fraud) AS confirmed_legit,
             count(*) FILTER (WHERE NOT actual_fraud AND is_fraud) AS false_alarms,
             count(*) FILTER (WHERE actual_fraud) AS confirmed_frauds,
             count(*) FILTER (WHERE actual_fraud AND NOT is_fraud) AS missed_frauds
      FROM d GROUP BY 1, 2)
SELECT *, flagged / n AS flag_rate,
       flagged / n / (SELECT nullif(avg(CAST(is_fraud AS INTEGER)), 0) FROM prediction_log) AS flag_rate_ratio,
       false_alarms / nullif(confirmed_legit, 0) AS false_alarm_rate,
       missed_frauds / nullif(confirmed_frauds, 0) AS miss_rate
FROM g
"""
