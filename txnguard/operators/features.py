"""Transaction features: amount, categorical, location, time, age, risk,
percentiles, entity profiles, label encoding and the model input presets.

Whole-table statistics (means, deviations, quantiles, medians) are computed
once as a small aggregate and applied as literals, so each feature family is
one projection over the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import columns as C
from ..functions.stats import average_rank_percentile, column_quantiles, exact_quantiles, quantiles, scalars
from ..session import materialize, small_side
from ..sources.tables import distinct_transactions
from .history import card_timeline, trailing_counts, velocity

AS_OF_DATE = "2026-07-15"
TRAIN_CUTOFF = "2026-01-01"
SCORE_END = "2026-07-15"
MODEL_REFERENCE_YEAR = 2025


# --------------------------------------------------------------------------- amount

def amount_stats(df: DataFrame) -> dict:
    """Whole-table statistics the amount features need."""
    st = scalars(df, F.avg("amt").alias("amt_mean"), F.stddev_samp("amt").alias("amt_std"),
                 F.avg("city_pop").alias("pop_mean"), F.stddev_samp("city_pop").alias("pop_std"))
    q = column_quantiles(df, ["amt", "city_pop"], [0.8, 0.9, 0.95])
    st["amt_q90"], st["pop_q80"] = q["amt"][0.9], q["city_pop"][0.8]
    st["amt_q"] = q["amt"]
    return st


def _zscore(c: str, mean, std) -> Column:
    if mean is None or std is None or std == 0:
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(mean)) / F.lit(std)


def _above(c: str, q) -> Column:
    return C.flag(F.col(c) > F.lit(q)) if q is not None else F.lit(0)


def add_amount_features(df: DataFrame, st: dict | None = None) -> DataFrame:
    st = st or amount_stats(df)
    return df.withColumns({
        "amt_log": C.safe_log1p("amt"),
        "amt_sqrt": C.safe_sqrt("amt"),
        "city_pop_log": C.safe_log1p("city_pop"),
        "is_round_amount": C.flag(F.col("amt") % 1 == 0),
        "amt_zscore": _zscore("amt", st["amt_mean"], st["amt_std"]),
        "city_pop_zscore": _zscore("city_pop", st["pop_mean"], st["pop_std"]),
        "is_high_amount": _above("amt", st["amt_q90"]),
        "is_large_city": _above("city_pop", st["pop_q80"]),
    })


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and population transforms, whole-table z-scores, quantile flags."""
    df = distinct_transactions(spark, data_dir)
    return add_amount_features(df).select(
        "record_index", "amt_log", "amt_sqrt", "city_pop_log", "is_round_amount",
        "amt_zscore", "city_pop_zscore", "is_high_amount", "is_large_city")


# --------------------------------------------------------------------------- categorical

def category_risk(c) -> Column:
    m = F.create_map(*[x for k, v in S.CATEGORY_RISK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, C.norm_lower(c)), F.lit(0))


def add_categorical_flags(df: DataFrame) -> DataFrame:
    g = C.norm_upper("gender")
    return df.withColumns({
        "gender_M": C.flag(g == "M"),
        "gender_F": C.flag(g == "F"),
        "category_risk": category_risk("category"),
        "state_high_risk": C.flag(C.norm_upper("state").isin(S.HIGH_RISK_STATES)),
    })


def categorical_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender flags and the fixed category and state risk values."""
    return add_categorical_flags(distinct_transactions(spark, data_dir)).select(
        "record_index", "gender_M", "gender_F", "category_risk", "state_high_risk")


# --------------------------------------------------------------------------- location

def add_geo_features(df: DataFrame, buckets=S.DISTANCE_BUCKETS,
                     distance: str = "distance_km") -> DataFrame:
    d = F.col(distance)
    same_state = C.flag(F.col("state") == F.substring("merch_zipcode", 1, 2))
    return (df.withColumn(distance, C.haversine_km("lat", "long", "merch_lat", "merch_long"))
            .withColumns({
                "distance_category": C.right_closed_bucket(d, buckets),
                "is_very_close": C.flag(d < 10),
                "is_local": C.flag(d < 50),
                "is_distant": C.flag(d > 200),
                "same_zip_prefix": C.flag(F.substring("zip", 1, 3) ==
                                          F.substring("merch_zipcode", 1, 3)),
                "same_state": same_state,
            })
            .withColumn("location_risk_score",
                        0.4 * C.flag(d > 100) + 0.3 * C.flag(F.col("same_state") == 0)
                        + 0.3 * C.flag(F.col("city_pop") < 10000)))


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance, distance buckets, zip/state matches, location risk."""
    return add_geo_features(distinct_transactions(spark, data_dir)).select(
        "record_index", "distance_km", "distance_category", "is_very_close", "is_local",
        "is_distant", "same_zip_prefix", "same_state", F.col("location_risk_score").cast("double"))


def add_location_clusters(df: DataFrame) -> DataFrame:
    def cell(a, b):
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                      F.concat_ws("_", C.grid_cell(a), C.grid_cell(b)))
    return df.withColumns({"location_cluster": cell("lat", "long"),
                           "merch_location_cluster": cell("merch_lat", "merch_long")})


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.1-degree grid cells of customer and merchant positions."""
    return add_location_clusters(distinct_transactions(spark, data_dir)).select(
        "record_index", "location_cluster", "merch_location_cluster")


def planar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's flat-earth customer-to-merchant distance."""
    return distinct_transactions(spark, data_dir).select(
        "record_index", C.planar_km("lat", "long", "merch_lat", "merch_long")
        .alias("planar_distance_km"))


# --------------------------------------------------------------------------- time

def add_time_features(df: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    t = F.col(ts)
    df = df.withColumns({
        "hour": F.hour(t), "day_of_week": C.weekday_monday0(t), "day_of_month": F.dayofmonth(t),
        "month": F.month(t), "quarter": F.quarter(t), "day_name": F.date_format(t, "EEEE"),
    })
    h, dw, dm = F.col("hour"), F.col("day_of_week"), F.col("day_of_month")
    hs, hc = C.cyclic("hour", 24)
    ds, dc = C.cyclic("day_of_week", 7)
    ms, mc = C.cyclic("month", 12)
    return df.withColumns({
        "is_weekend": C.flag(dw >= 5),
        "is_night": C.flag((h >= 23) | (h <= 5)),
        "is_business_hours": C.flag(h.between(9, 17)),
        "is_early_morning": C.flag(h.between(6, 9)),
        "is_evening": C.flag(h.between(18, 22)),
        "is_month_end": C.flag(dm >= 28),
        "is_month_start": C.flag(dm <= 3),
        "is_mid_month": C.flag(dm.between(14, 16)),
        "hour_sin": hs, "hour_cos": hc, "dow_sin": ds, "dow_cos": dc,
        "month_sin": ms, "month_cos": mc,
    })


TIME_COLUMNS = ["hour", "day_of_week", "day_of_month", "month", "quarter", "day_name",
                "is_weekend", "is_night", "is_business_hours", "is_early_morning", "is_evening",
                "is_month_end", "is_month_start", "is_mid_month", "hour_sin", "hour_cos",
                "dow_sin", "dow_cos", "month_sin", "month_cos"]


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, time-of-day flags and cyclic encodings."""
    return add_time_features(distinct_transactions(spark, data_dir)).select(
        "record_index", *TIME_COLUMNS)


def epoch_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, hour and weekday (Monday = 0) from epoch seconds."""
    df = distinct_transactions(spark, data_dir)
    ts = F.timestamp_seconds("unix_time")
    return df.select("record_index", ts.alias("event_ts"), F.hour(ts).alias("hour"),
                     C.weekday_monday0(ts).alias("day_of_week"))


# --------------------------------------------------------------------------- age

def add_customer_age(df: DataFrame, as_of: str = AS_OF_DATE, fill_median: bool = True,
                     buckets=S.AGE_BUCKETS) -> DataFrame:
    age = C.age_in_days_years("dob", as_of)
    df = df.withColumn("customer_age", age)
    if fill_median:
        med = quantiles(df, "customer_age", [0.5])[0.5]
        if med is not None:
            df = df.withColumn("customer_age", F.coalesce("customer_age", F.lit(med)))
    a = F.col("customer_age")
    yrs = C.completed_years("dob", as_of)
    return df.withColumns({
        "age_category": C.right_closed_bucket(a, buckets, zero_in_first=False),
        "is_young": C.flag(a < 25),
        "is_senior": C.flag(a >= 65),
        "is_prime_age": C.flag((a >= 25) & (a < 65)),
        "age_risk_score": F.when(a < 25, 0.3).when(a > 70, 0.2).otherwise(0.1),
        # greatest / least skip nulls, so a missing dob is handled first.
        "age_years": F.when(F.col("dob").isNull(), F.lit(35))
                      .otherwise(F.least(F.greatest(yrs, F.lit(0)), F.lit(120))),
        "age_model": F.coalesce(F.lit(MODEL_REFERENCE_YEAR) - F.year("dob"), F.lit(40)),
    })


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-holder age at a fixed date, its bands and flags, and the model variants."""
    return add_customer_age(distinct_transactions(spark, data_dir)).select(
        "record_index", "customer_age", "age_category", "is_young", "is_senior", "is_prime_age",
        "age_risk_score", F.col("age_years").cast("int"), F.col("age_model").cast("int"))


# --------------------------------------------------------------------------- risk

def add_risk_scores(df: DataFrame, q: dict | None = None) -> DataFrame:
    """Needs is_night, is_weekend (time features) and distance_km (geo)."""
    q = q or quantiles(df, "amt", [0.9, 0.95])
    q90, q95 = q[0.9], q[0.95]
    amt, d = F.col("amt"), F.col("distance_km")
    above90 = (amt > F.lit(q90)) if q90 is not None else F.lit(False)
    above95 = (amt > F.lit(q95)) if q95 is not None else F.lit(False)
    night, weekend = F.col("is_night"), F.col("is_weekend")
    df = df.withColumns({
        "amount_risk": F.when(above95, 0.8).when(above90, 0.5).otherwise(0.1),
        "time_risk": 0.3 * night + 0.2 * weekend + 0.5 * night,
        "location_risk": F.when(d > 200, 0.6).when(d > 100, 0.4).otherwise(0.1),
        "risk_score": 0.3 * night + 0.4 * C.flag(above90) + 0.3 * C.flag(d > 100),
    })
    return df.withColumn("composite_risk_score", 0.4 * F.col("amount_risk")
                         + 0.3 * F.col("time_risk") + 0.3 * F.col("location_risk"))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based composite and simple risk scores."""
    df = add_geo_features(add_time_features(distinct_transactions(spark, data_dir)))
    return add_risk_scores(df).select(
        "record_index", "amount_risk", F.col("time_risk").cast("double"), "location_risk",
        "composite_risk_score", F.col("risk_score").cast("double"))


# --------------------------------------------------------------------------- percentiles

def add_amount_percentiles(df: DataFrame) -> DataFrame:
    df = average_rank_percentile(df, "amt", out="amt_percentile")
    df = df.withColumn("_cat", C.norm_lower("category"))
    within = average_rank_percentile(df.where(F.col("_cat").isNotNull()), "amt", ["_cat"],
                                     out="_pct_cat").select("record_index", "_pct_cat")
    ones = (df.where(F.col("_cat").isNotNull() & F.col("amt").isNotNull())
            .groupBy("_cat").agg(F.count("amt").alias("_n_cat")))
    df = df.join(within, "record_index", "left").join(ones, "_cat", "left")
    pct = F.when(F.col("_n_cat") > 1, F.col("_pct_cat"))
    return df.withColumn("amt_percentile_in_category",
                         F.coalesce(pct, F.lit(0.5))).drop("_cat", "_pct_cat", "_n_cat")


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank percentile of each amount, overall and within its category."""
    return add_amount_percentiles(distinct_transactions(spark, data_dir)).select(
        "record_index", "amt_percentile", "amt_percentile_in_category")


# --------------------------------------------------------------------------- card history

def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the card's previous transaction and rapid-use flags."""
    return velocity(distinct_transactions(spark, data_dir)).select(
        "record_index", "prev_transaction_time", "time_since_last_transaction",
        "is_rapid_transaction", "is_very_rapid")


def card_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card's transactions in the hour and the day before each one."""
    return trailing_counts(distinct_transactions(spark, data_dir))


def add_card_history(df: DataFrame) -> DataFrame:
    return with_history_inputs(card_timeline(df))


def with_history_inputs(timeline: DataFrame) -> DataFrame:
    return timeline.withColumns({
        "transaction_time": C.hours_between("trans_date_trans_time", "prev_ts"),
        "transaction_avg": F.col("card_avg"),
        "transaction_std": F.col("card_std"),
    })


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card gaps and amount statistics, whole-history and point-in-time."""
    return add_card_history(distinct_transactions(spark, data_dir)).select(
        "record_index", "transaction_time", "transaction_avg", "transaction_std",
        "avg_to_date", "std_to_date")


# --------------------------------------------------------------------------- profiles

def _r4(c: Column) -> Column:
    return F.bround(c, 4).cast("double")


def _exact(c: str) -> Column:
    """The column as a wide decimal, so sums and means of money and 0/1
    labels are exact and rounding half to even at 4 places is not moved by
    binary floating-point error."""
    return F.col(c).cast("decimal(30,10)")


def _join_profile(df: DataFrame, rows: DataFrame | None, key: str, **columns: Column) -> DataFrame:
    """Aggregate ``columns`` of ``rows`` (by default ``df``) per non-null ``key`` and join them to every row of ``df``. Nulls
    become the column's exact median over all rows, found in the profile table by
    the number of rows behind each of its entries."""
    rows = df if rows is None else rows
    if "distance_km" not in rows.columns:
        rows = rows.withColumn("distance_km", C.haversine_km("lat", "long", "merch_lat", "merch_long"))
    prof = materialize(rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.count("*").alias("_rows"), *(c.alias(name) for name, c in columns.items())))
    long = prof.select("_rows", F.explode(F.array(*(
        F.struct(F.lit(name).alias("k"), F.col(name).alias("v")) for name in columns))).alias("kv")).select("_rows", "kv.*")
    medians = {r["k"]: r["value"] for r in exact_quantiles(long, "v", [0.5], ["k"], "_rows").collect()}
    joined = df.join(small_side(prof.drop("_rows")), F.col(key) == F.col("_key"), "left").drop("_key")
    return joined.withColumns({c: F.coalesce(c, F.lit(medians.get(c)).cast("double")) for c in columns})


def add_customer_profile(df: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per-card statistics on each row (the card's own and later rows included).
    They are taken from ``rows`` if given: the same transactions, cheaper to read than ``df``."""
    if "distance_km" not in df.columns:
        df = df.withColumn("distance_km", C.haversine_km("lat", "long", "merch_lat", "merch_long"))
    return _join_profile(
        df, rows, "cc_num", amt_count=_r4(F.count("amt")), amt_mean=_r4(F.avg(_exact("amt"))), amt_std=_r4(F.stddev_samp("amt")),
        amt_min=_r4(F.min("amt")), amt_max=_r4(F.max("amt")), amt_sum=_r4(F.sum(_exact("amt"))),
        distance_mean=_r4(F.avg("distance_km")), distance_std=_r4(F.stddev_samp("distance_km")),
        is_fraud_sum=_r4(F.sum("is_fraud")), is_fraud_mean=_r4(F.avg(_exact("is_fraud"))))


CUSTOMER_PROFILE_COLUMNS = ["amt_count", "amt_mean", "amt_std", "amt_min", "amt_max", "amt_sum",
                            "distance_mean", "distance_std", "is_fraud_sum", "is_fraud_mean"]
MERCHANT_PROFILE_COLUMNS = ["amt_count_merchant_hist", "amt_mean_merchant_hist",
                            "amt_std_merchant_hist", "is_fraud_sum_merchant_hist",
                            "is_fraud_mean_merchant_hist", "distance_mean_merchant_hist"]


def add_merchant_profile(df: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per-merchant statistics on each row, from ``rows`` if given."""
    if "distance_km" not in df.columns:
        df = df.withColumn("distance_km", C.haversine_km("lat", "long", "merch_lat", "merch_long"))
    return _join_profile(
        df, rows, "merchant", amt_count_merchant_hist=_r4(F.count("amt")), amt_mean_merchant_hist=_r4(F.avg(_exact("amt"))),
        amt_std_merchant_hist=_r4(F.stddev_samp("amt")), is_fraud_sum_merchant_hist=_r4(F.sum("is_fraud")),
        is_fraud_mean_merchant_hist=_r4(F.avg(_exact("is_fraud"))),
        distance_mean_merchant_hist=_r4(F.avg("distance_km")))


def customer_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card amount, distance and fraud statistics on every row of the card."""
    return add_customer_profile(distinct_transactions(spark, data_dir)).select(
        "record_index", *CUSTOMER_PROFILE_COLUMNS)


def merchant_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-merchant amount, fraud and distance statistics on every row."""
    return add_merchant_profile(distinct_transactions(spark, data_dir)).select(
        "record_index", *MERCHANT_PROFILE_COLUMNS)


# --------------------------------------------------------------------------- label encoding

def fit_label_codes(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code dictionary: per column, each distinct non-null value gets its
    0-based position in code-point order. Distinct values are ranked with the
    distributed running-count helper, not a single-task window."""
    from ..functions.stats import value_ranks
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("string").alias("value"))
                                            for c in columns])).alias("kv")).select("kv.*")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    ranks = value_ranks(distinct, "value", ["column_name"])
    return materialize(ranks.select("column_name", "value", F.col("below").cast("int").alias("code")))


def apply_label_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str],
                      suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) each column by its code; unseen or null → −1.
    ``codes`` is a stored table; it is sent to all tasks if it is small."""
    codes = small_side(codes)
    for c in columns:
        d = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        df = (df.join(d, F.col(c) == F.col(f"_v_{c}"), "left")
              .withColumn(c + suffix, F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("int"))
              .drop(f"_v_{c}", f"_code_{c}"))
    return df


def training_rows(df: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return df.where(F.col("trans_date_trans_time") < F.to_timestamp(F.lit(cutoff)))


def later_rows(df: DataFrame, start: str = TRAIN_CUTOFF, end: str = SCORE_END) -> DataFrame:
    ts = F.col("trans_date_trans_time")
    return df.where((ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end))))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionaries for merchant, category, gender and state from training rows."""
    df = distinct_transactions(spark, data_dir)
    return fit_label_codes(training_rows(df), ["merchant", "category", "gender", "state"])


# --------------------------------------------------------------------------- presets

def add_features_enhanced(df: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The 13 inputs of the published model (plus record_index, is_fraud) for rows
    with a card number. The codes are fitted on all training rows, with or without one."""
    cols = ["merchant", "category", "gender"]
    codes = codes if codes is not None else fit_label_codes(training_rows(df), cols)
    return add_coded_inputs(add_card_history(df.where(F.col("cc_num").isNotNull())), codes)


def add_coded_inputs(df: DataFrame, codes: DataFrame) -> DataFrame:
    """The published model's inputs that come from the transaction alone: codes, age and calendar parts."""
    df = apply_label_codes(df, codes, ["merchant", "category", "gender"])
    t = F.col("trans_date_trans_time")
    return df.withColumns({
        "age": (F.lit(MODEL_REFERENCE_YEAR) - F.year("dob")).cast("int"),
        "day": F.dayofmonth(t), "month": F.month(t), "hour": F.hour(t),
    })


def features_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the published model: codes, amount, location, card
    timing statistics, age and calendar parts."""
    return add_features_enhanced(distinct_transactions(spark, data_dir)).select(
        "record_index", *S.ENHANCED_FEATURES, "is_fraud")


def add_features_original(df: DataFrame, codes: DataFrame | None = None,
                          as_of: str = AS_OF_DATE) -> DataFrame:
    cols = ["gender", "category", "state"]
    codes = codes if codes is not None else fit_label_codes(training_rows(df), cols)
    t = F.col("trans_date_trans_time")
    df = add_customer_age(df, as_of)
    df = df.withColumns({
        "amt_log": C.safe_log1p("amt"), "city_pop_log": C.safe_log1p("city_pop"),
        "customer_merchant_distance": C.haversine_km("lat", "long", "merch_lat", "merch_long"),
        "hour": F.hour(t), "day_of_week": C.weekday_monday0(t),
    }).withColumns({
        "is_weekend": C.flag(F.col("day_of_week") >= 5),
        "is_night": C.flag((F.col("hour") < 6) | (F.col("hour") > 22)),
    })
    return apply_label_codes(df, codes, cols, suffix="_encoded")


def features_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 inputs of the original model."""
    return add_features_original(distinct_transactions(spark, data_dir)).select(
        "record_index", *S.ORIGINAL_FEATURES, "is_fraud")


def add_features_advanced(df: DataFrame) -> DataFrame:
    """The notebook feature set: basic, temporal, demographic, categorical and
    risk features, with the notebook's distance and age bucket edges."""
    cols = ["category", "gender", "state"]
    codes = fit_label_codes(training_rows(df), cols)
    df = add_amount_features(df)
    df = add_time_features(df)
    df = df.withColumn("distance_km", C.haversine_km("lat", "long", "merch_lat", "merch_long"))
    df = df.withColumn("distance_category",
                       C.right_closed_bucket("distance_km", S.DISTANCE_BUCKETS_NOTEBOOK))
    df = add_customer_age(df, buckets=S.AGE_BUCKETS_NOTEBOOK)
    df = apply_label_codes(df, codes, cols, suffix="_encoded")
    q90 = quantiles(df, "amt", [0.9])[0.9]
    above90 = (F.col("amt") > F.lit(q90)) if q90 is not None else F.lit(False)
    return df.withColumn("risk_score", 0.3 * F.col("is_night") + 0.4 * C.flag(above90)
                         + 0.3 * C.flag(F.col("distance_km") > 100))


ADVANCED_FEATURES = ["amt", "amt_log", "amt_sqrt", "amt_zscore", "city_pop", "city_pop_log",
                     "distance_km", "hour", "day_of_week", "month", "is_weekend", "is_night",
                     "is_business_hours", "customer_age", "is_young", "is_senior",
                     "category_encoded", "gender_encoded", "state_encoded",
                     "is_high_amount", "is_large_city", "risk_score"]


def features_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-input notebook feature set."""
    return add_features_advanced(distinct_transactions(spark, data_dir)).select(
        "record_index", *ADVANCED_FEATURES, "distance_category", "age_category", "is_fraud")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs in the model's fixed order as one array, nulls as 0."""
    df = add_features_enhanced(distinct_transactions(spark, data_dir))
    return df.select("record_index", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                               for c in S.ENHANCED_FEATURES]).alias("features"))


# Reference SQL (DuckDB dialect) for per-row features and profile joins; tests
# run each over the same parquet tables and compare with the Spark result.

_DISTINCT_ROWS = "SELECT DISTINCT * FROM card_transactions"

_HAVERSINE_A = ("(pow(sin(radians(merch_lat - lat) / 2), 2) "
                "+ cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2))")
_HAVERSINE_SQL = f"2 * 6371.0 * asin(sqrt(CASE WHEN {_HAVERSINE_A} > 1 THEN 1.0 ELSE {_HAVERSINE_A} END))"

PLANAR_DISTANCE_SQL = f"""
SELECT record_index, 111 * sqrt(pow(merch_lat - lat, 2) + pow(merch_long - long, 2)) AS planar_distance_km
FROM ({_DISTINCT_ROWS})
"""

EPOCH_PARTS_SQL = f"""
SELECT record_index, to_timestamp(unix_time) AS event_ts, hour(to_timestamp(unix_time)) AS hour,
       isodow(to_timestamp(unix_time)) - 1 AS day_of_week
FROM ({_DISTINCT_ROWS})
"""

LOCATION_CLUSTERS_SQL = f"""
SELECT record_index,
       CASE WHEN lat IS NULL OR long IS NULL THEN NULL ELSE
         CAST(round_even(lat * 10, 0) / 10 AS VARCHAR) || '_' || CAST(round_even(long * 10, 0) / 10 AS VARCHAR)
       END AS location_cluster,
       CASE WHEN merch_lat IS NULL OR merch_long IS NULL THEN NULL ELSE
         CAST(round_even(merch_lat * 10, 0) / 10 AS VARCHAR) || '_'
         || CAST(round_even(merch_long * 10, 0) / 10 AS VARCHAR)
       END AS merch_location_cluster
FROM ({_DISTINCT_ROWS})
"""

TRAILING_COUNTS_SQL = f"""
WITH s AS (SELECT record_index, cc_num, CAST(floor(epoch(trans_date_trans_time)) AS BIGINT) AS s
           FROM ({_DISTINCT_ROWS}) WHERE cc_num IS NOT NULL)
SELECT record_index,
       count(*) OVER (PARTITION BY cc_num ORDER BY s RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING)
           AS transactions_last_hour,
       count(*) OVER (PARTITION BY cc_num ORDER BY s RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
           AS transactions_last_day
FROM s
"""

CARD_VELOCITY_SQL = f"""
WITH v AS (
  SELECT record_index, trans_date_trans_time AS t,
         lag(trans_date_trans_time) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time, record_index)
             AS prev_transaction_time
  FROM ({_DISTINCT_ROWS}) WHERE cc_num IS NOT NULL),
h AS (SELECT *, coalesce((epoch(t) - epoch(prev_transaction_time)) / 3600.0, 24.0)
                    AS time_since_last_transaction FROM v)
SELECT record_index, prev_transaction_time, time_since_last_transaction,
       CASE WHEN time_since_last_transaction < 1 THEN 1 ELSE 0 END AS is_rapid_transaction,
       CASE WHEN time_since_last_transaction < 0.1 THEN 1 ELSE 0 END AS is_very_rapid
FROM h
"""

CUSTOMER_PROFILE_JOIN_SQL = f"""
WITH d AS (SELECT *, {_HAVERSINE_SQL} AS distance_km FROM ({_DISTINCT_ROWS})),
g AS (SELECT cc_num, round_even(count(amt)::DOUBLE, 4) AS amt_count, round_even(sum(amt::DECIMAL(18, 4))::DOUBLE / count(amt), 4) AS amt_mean,
             round_even(stddev_samp(amt), 4) AS amt_std, round_even(min(amt), 4) AS amt_min,
             round_even(max(amt), 4) AS amt_max, round_even(sum(amt), 4) AS amt_sum,
             round_even(avg(distance_km), 4) AS distance_mean,
             round_even(stddev_samp(distance_km), 4) AS distance_std,
             round_even(sum(is_fraud)::DOUBLE, 4) AS is_fraud_sum, round_even(avg(is_fraud), 4) AS is_fraud_mean
      FROM d WHERE cc_num IS NOT NULL GROUP BY cc_num),
j AS (SELECT d.record_index, g.* EXCLUDE (cc_num) FROM d LEFT JOIN g ON d.cc_num = g.cc_num)
SELECT record_index,
       coalesce(amt_count, (SELECT quantile_cont(amt_count, 0.5) FROM j)) AS amt_count,
       coalesce(amt_mean, (SELECT quantile_cont(amt_mean, 0.5) FROM j)) AS amt_mean,
       coalesce(amt_std, (SELECT quantile_cont(amt_std, 0.5) FROM j)) AS amt_std,
       coalesce(amt_min, (SELECT quantile_cont(amt_min, 0.5) FROM j)) AS amt_min,
       coalesce(amt_max, (SELECT quantile_cont(amt_max, 0.5) FROM j)) AS amt_max,
       coalesce(amt_sum, (SELECT quantile_cont(amt_sum, 0.5) FROM j)) AS amt_sum,
       coalesce(distance_mean, (SELECT quantile_cont(distance_mean, 0.5) FROM j)) AS distance_mean,
       coalesce(distance_std, (SELECT quantile_cont(distance_std, 0.5) FROM j)) AS distance_std,
       coalesce(is_fraud_sum, (SELECT quantile_cont(is_fraud_sum, 0.5) FROM j)) AS is_fraud_sum,
       coalesce(is_fraud_mean, (SELECT quantile_cont(is_fraud_mean, 0.5) FROM j)) AS is_fraud_mean
FROM j
"""

MERCHANT_PROFILE_JOIN_SQL = f"""
WITH d AS (SELECT *, {_HAVERSINE_SQL} AS distance_km FROM ({_DISTINCT_ROWS})),
g AS (SELECT merchant, round_even(count(amt)::DOUBLE, 4) AS amt_count_merchant_hist,
             round_even(sum(amt::DECIMAL(18, 4))::DOUBLE / count(amt), 4) AS amt_mean_merchant_hist,
             round_even(stddev_samp(amt), 4) AS amt_std_merchant_hist,
             round_even(sum(is_fraud)::DOUBLE, 4) AS is_fraud_sum_merchant_hist,
             round_even(avg(is_fraud), 4) AS is_fraud_mean_merchant_hist,
             round_even(avg(distance_km), 4) AS distance_mean_merchant_hist
      FROM d GROUP BY merchant),
j AS (SELECT d.record_index, g.* EXCLUDE (merchant) FROM d LEFT JOIN g ON d.merchant = g.merchant)
SELECT record_index,
       coalesce(amt_count_merchant_hist, (SELECT quantile_cont(amt_count_merchant_hist, 0.5) FROM j))
           AS amt_count_merchant_hist,
       coalesce(amt_mean_merchant_hist, (SELECT quantile_cont(amt_mean_merchant_hist, 0.5) FROM j))
           AS amt_mean_merchant_hist,
       coalesce(amt_std_merchant_hist, (SELECT quantile_cont(amt_std_merchant_hist, 0.5) FROM j))
           AS amt_std_merchant_hist,
       coalesce(is_fraud_sum_merchant_hist, (SELECT quantile_cont(is_fraud_sum_merchant_hist, 0.5) FROM j))
           AS is_fraud_sum_merchant_hist,
       coalesce(is_fraud_mean_merchant_hist, (SELECT quantile_cont(is_fraud_mean_merchant_hist, 0.5) FROM j))
           AS is_fraud_mean_merchant_hist,
       coalesce(distance_mean_merchant_hist, (SELECT quantile_cont(distance_mean_merchant_hist, 0.5) FROM j))
           AS distance_mean_merchant_hist
FROM j
"""

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

CATEGORICAL_FLAGS_SQL = f"""
WITH t AS (SELECT record_index, upper({_TRIM.format('gender')}) AS g, lower({_TRIM.format('category')}) AS c,
                  upper({_TRIM.format('state')}) AS s
           FROM ({_DISTINCT_ROWS}))
SELECT record_index, CASE WHEN g = 'M' THEN 1 ELSE 0 END AS gender_M,
       CASE WHEN g = 'F' THEN 1 ELSE 0 END AS gender_F,
       CASE WHEN c IN ('grocery_pos', 'grocery_net') THEN 1 WHEN c = 'gas_transport' THEN 2
            WHEN c IN ('misc_net', 'misc_pos') THEN 3 WHEN c = 'entertainment' THEN 4 ELSE 0 END AS category_risk,
       CASE WHEN s IN ('CA', 'FL', 'TX', 'NY') THEN 1 ELSE 0 END AS state_high_risk
FROM t
"""

TIME_FEATURES_SQL = f"""
WITH t AS (SELECT record_index, hour(trans_date_trans_time) AS hour,
                  isodow(trans_date_trans_time) - 1 AS day_of_week, day(trans_date_trans_time) AS day_of_month,
                  month(trans_date_trans_time) AS month, quarter(trans_date_trans_time) AS quarter,
                  dayname(trans_date_trans_time) AS day_name
           FROM ({_DISTINCT_ROWS}))
SELECT *, CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour >= 23 OR hour <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN hour BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
       CASE WHEN hour BETWEEN 6 AND 9 THEN 1 ELSE 0 END AS is_early_morning,
       CASE WHEN hour BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS is_evening,
       CASE WHEN day_of_month >= 28 THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN day_of_month <= 3 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN day_of_month BETWEEN 14 AND 16 THEN 1 ELSE 0 END AS is_mid_month,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
FROM t
"""

RISK_SCORES_SQL = f"""
WITH d AS (SELECT record_index, amt, {_HAVERSINE_SQL} AS distance_km,
                  CASE WHEN hour(trans_date_trans_time) >= 23 OR hour(trans_date_trans_time) <= 5
                       THEN 1 ELSE 0 END AS is_night,
                  CASE WHEN isodow(trans_date_trans_time) >= 6 THEN 1 ELSE 0 END AS is_weekend
           FROM ({_DISTINCT_ROWS})),
q AS (SELECT quantile_cont(amt, 0.9) AS q90, quantile_cont(amt, 0.95) AS q95 FROM d),
r AS (SELECT d.*, CASE WHEN amt > q95 THEN 0.8 WHEN amt > q90 THEN 0.5 ELSE 0.1 END AS amount_risk,
             0.3 * is_night + 0.2 * is_weekend + 0.5 * is_night AS time_risk,
             CASE WHEN distance_km > 200 THEN 0.6 WHEN distance_km > 100 THEN 0.4 ELSE 0.1 END AS location_risk,
             0.3 * is_night + 0.4 * CASE WHEN amt > q90 THEN 1 ELSE 0 END
               + 0.3 * CASE WHEN distance_km > 100 THEN 1 ELSE 0 END AS risk_score
      FROM d, q)
SELECT record_index, amount_risk, time_risk, location_risk,
       0.4 * amount_risk + 0.3 * time_risk + 0.3 * location_risk AS composite_risk_score, risk_score
FROM r
"""

AMOUNT_PERCENTILES_SQL = f"""
WITH t AS (SELECT record_index, amt, lower({_TRIM.format('category')}) AS cat FROM ({_DISTINCT_ROWS})),
a AS (SELECT record_index,
             (rank() OVER (ORDER BY amt) - 1 + (count(*) OVER (PARTITION BY amt) + 1) / 2.0)
               / count(*) OVER () AS amt_percentile
      FROM t WHERE amt IS NOT NULL),
c AS (SELECT record_index, count(*) OVER (PARTITION BY cat) AS n_cat,
             (rank() OVER (PARTITION BY cat ORDER BY amt) - 1
               + (count(*) OVER (PARTITION BY cat, amt) + 1) / 2.0) / count(*) OVER (PARTITION BY cat) AS p
      FROM t WHERE amt IS NOT NULL AND cat IS NOT NULL)
SELECT t.record_index, a.amt_percentile,
       CASE WHEN c.p IS NULL OR c.n_cat = 1 THEN 0.5 ELSE c.p END AS amt_percentile_in_category
FROM t LEFT JOIN a USING (record_index) LEFT JOIN c USING (record_index)
"""

CUSTOMER_AGE_SQL = f"""
WITH t AS (SELECT record_index, dob, date_diff('day', dob, DATE '2026-07-15') / 365.25 AS raw_age
           FROM ({_DISTINCT_ROWS})),
m AS (SELECT quantile_cont(raw_age, 0.5) AS med FROM t WHERE dob IS NOT NULL),
a AS (SELECT record_index, dob, coalesce(raw_age, med) AS customer_age FROM t, m)
SELECT record_index, customer_age,
       CASE WHEN customer_age <= 0 THEN NULL WHEN customer_age <= 25 THEN 'young'
            WHEN customer_age <= 35 THEN 'young_adult' WHEN customer_age <= 50 THEN 'middle_aged'
            WHEN customer_age <= 65 THEN 'senior' ELSE 'elderly' END AS age_category,
       CASE WHEN customer_age < 25 THEN 1 ELSE 0 END AS is_young,
       CASE WHEN customer_age >= 65 THEN 1 ELSE 0 END AS is_senior,
       CASE WHEN customer_age >= 25 AND customer_age < 65 THEN 1 ELSE 0 END AS is_prime_age,
       CASE WHEN customer_age < 25 THEN 0.3 WHEN customer_age > 70 THEN 0.2 ELSE 0.1 END AS age_risk_score,
       CASE WHEN dob IS NULL THEN 35 ELSE least(120, greatest(0,
            2026 - year(dob) - CASE WHEN (month(dob), day(dob)) > (7, 15) THEN 1 ELSE 0 END)) END AS age_years,
       CASE WHEN dob IS NULL THEN 40 ELSE 2025 - year(dob) END AS age_model
FROM a
"""

AMOUNT_FEATURES_SQL = f"""
WITH t AS ({_DISTINCT_ROWS}),
s AS (SELECT avg(amt) AS am, stddev_samp(amt) AS asd, avg(city_pop) AS pm, stddev_samp(city_pop) AS psd,
             quantile_cont(amt, 0.9) AS aq90, quantile_cont(city_pop, 0.8) AS pq80 FROM t)
SELECT record_index,
       CASE WHEN 1 + amt > 0 THEN ln(1 + amt) END AS amt_log,
       CASE WHEN amt >= 0 THEN sqrt(amt) END AS amt_sqrt,
       CASE WHEN 1 + city_pop > 0 THEN ln(1 + city_pop) END AS city_pop_log,
       CASE WHEN amt = floor(amt) THEN 1 ELSE 0 END AS is_round_amount,
       CASE WHEN asd > 0 THEN (amt - am) / asd END AS amt_zscore,
       CASE WHEN psd > 0 THEN (city_pop - pm) / psd END AS city_pop_zscore,
       CASE WHEN amt > aq90 THEN 1 ELSE 0 END AS is_high_amount,
       CASE WHEN city_pop > pq80 THEN 1 ELSE 0 END AS is_large_city
FROM t, s
"""

LABEL_ENCODE_SQL = """
WITH t AS (SELECT * FROM card_transactions WHERE trans_date_trans_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
v AS (SELECT DISTINCT 'merchant' AS column_name, merchant AS value FROM t WHERE merchant IS NOT NULL
      UNION SELECT DISTINCT 'category', category FROM t WHERE category IS NOT NULL
      UNION SELECT DISTINCT 'gender', gender FROM t WHERE gender IS NOT NULL
      UNION SELECT DISTINCT 'state', state FROM t WHERE state IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""

CARD_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM ({_DISTINCT_ROWS}) WHERE cc_num IS NOT NULL)
SELECT record_index,
       (epoch(trans_date_trans_time) - epoch(lag(trans_date_trans_time) OVER w)) / 3600.0 AS transaction_time,
       avg(amt) OVER (PARTITION BY cc_num) AS transaction_avg,
       stddev_samp(amt) OVER (PARTITION BY cc_num) AS transaction_std,
       avg(amt) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_to_date,
       stddev_samp(amt) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS std_to_date
FROM t
WINDOW w AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, record_index)
"""

GEO_FEATURES_SQL = f"""
WITH d AS (SELECT *, {_HAVERSINE_SQL} AS distance_km FROM ({_DISTINCT_ROWS})),
f AS (SELECT record_index, distance_km,
             CASE WHEN distance_km IS NULL THEN NULL WHEN distance_km <= 10 THEN 'very_close'
                  WHEN distance_km <= 50 THEN 'close' WHEN distance_km <= 200 THEN 'medium'
                  WHEN distance_km <= 1000 THEN 'far' ELSE 'very_far' END AS distance_category,
             CASE WHEN distance_km < 10 THEN 1 ELSE 0 END AS is_very_close,
             CASE WHEN distance_km < 50 THEN 1 ELSE 0 END AS is_local,
             CASE WHEN distance_km > 200 THEN 1 ELSE 0 END AS is_distant,
             CASE WHEN substring(zip, 1, 3) = substring(merch_zipcode, 1, 3) THEN 1 ELSE 0 END AS same_zip_prefix,
             CASE WHEN state = substring(merch_zipcode, 1, 2) THEN 1 ELSE 0 END AS same_state,
             city_pop
      FROM d)
SELECT record_index, distance_km, distance_category, is_very_close, is_local, is_distant, same_zip_prefix,
       same_state, 0.4 * CASE WHEN distance_km > 100 THEN 1 ELSE 0 END + 0.3 * CASE WHEN same_state = 0 THEN 1 ELSE 0 END
                   + 0.3 * CASE WHEN city_pop < 10000 THEN 1 ELSE 0 END AS location_risk_score
FROM f
"""

_CODES = """
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT '{0}' AS column_name, {0} AS value FROM card_transactions
      WHERE {0} IS NOT NULL AND trans_date_trans_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
      UNION SELECT DISTINCT '{1}', {1} FROM card_transactions
      WHERE {1} IS NOT NULL AND trans_date_trans_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
      UNION SELECT DISTINCT '{2}', {2} FROM card_transactions
      WHERE {2} IS NOT NULL AND trans_date_trans_time < TIMESTAMPTZ '2026-01-01 00:00:00+00')
"""

FEATURES_ORIGINAL_SQL = f"""
WITH t AS (SELECT *, {_HAVERSINE_SQL} AS customer_merchant_distance FROM ({_DISTINCT_ROWS})),
codes AS ({_CODES.format("gender", "category", "state")}),
a AS (SELECT record_index, customer_age FROM ({CUSTOMER_AGE_SQL}))
SELECT t.record_index, t.amt, CASE WHEN 1 + t.amt > 0 THEN ln(1 + t.amt) END AS amt_log,
       CASE WHEN 1 + t.city_pop > 0 THEN ln(1 + t.city_pop) END AS city_pop_log, t.customer_merchant_distance,
       hour(t.trans_date_trans_time) AS hour, isodow(t.trans_date_trans_time) - 1 AS day_of_week,
       CASE WHEN isodow(t.trans_date_trans_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(t.trans_date_trans_time) < 6 OR hour(t.trans_date_trans_time) > 22 THEN 1 ELSE 0 END AS is_night,
       a.customer_age, coalesce(g.code, -1) AS gender_encoded, coalesce(c.code, -1) AS category_encoded,
       coalesce(s.code, -1) AS state_encoded, t.is_fraud
FROM t JOIN a USING (record_index)
LEFT JOIN codes g ON g.column_name = 'gender' AND g.value = t.gender
LEFT JOIN codes c ON c.column_name = 'category' AND c.value = t.category
LEFT JOIN codes s ON s.column_name = 'state' AND s.value = t.state
"""

FEATURES_ENHANCED_SQL = f"""
WITH t AS (SELECT * FROM ({_DISTINCT_ROWS}) WHERE cc_num IS NOT NULL),
codes AS ({_CODES.format("merchant", "category", "gender")}),
h AS (SELECT record_index, transaction_time, transaction_avg, transaction_std FROM ({CARD_HISTORY_SQL}))
SELECT t.record_index, coalesce(m.code, -1) AS merchant, coalesce(c.code, -1) AS category, t.amt,
       coalesce(g.code, -1) AS gender, t.lat, t.long, h.transaction_time, h.transaction_std, h.transaction_avg,
       2025 - year(t.dob) AS age, day(t.trans_date_trans_time) AS day, month(t.trans_date_trans_time) AS month,
       hour(t.trans_date_trans_time) AS hour, t.is_fraud
FROM t JOIN h USING (record_index)
LEFT JOIN codes m ON m.column_name = 'merchant' AND m.value = t.merchant
LEFT JOIN codes c ON c.column_name = 'category' AND c.value = t.category
LEFT JOIN codes g ON g.column_name = 'gender' AND g.value = t.gender
"""
