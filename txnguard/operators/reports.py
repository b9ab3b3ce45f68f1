"""Exploratory and risk reports over the labelled transaction table.

Every report is a hash aggregate with partial and final phases; per-group
exact medians and quartiles use the distributed quantile helper, and tests or
p-values that need special functions are finished on the single result row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions import columns as C
from ..functions.stats import exact_quantiles, quantiles, scalars, value_ranks
from ..sources.tables import distinct_transactions, transactions
from .features import add_customer_age

R = "fraud_rate"


def _rate_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("count"),
            F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("fraud_count")]


def _with_rate(df: DataFrame, rnd: int | None = None) -> DataFrame:
    r = F.col("fraud_count") / F.col("count")
    return df.withColumn(R, F.bround(r, rnd) if rnd is not None else r)


# --------------------------------------------------------------------------- category / merchant

def category_report(df: DataFrame) -> DataFrame:
    cat = df.withColumn("category", C.norm_lower("category")).where(F.col("category").isNotNull())
    agg = cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("fraud_count"),
        # A decimal mean is exact, so rounding half to even is not moved by
        # binary floating-point error.
        F.avg(F.col("amt").cast("decimal(30,10)")).alias("avg_amount"))
    med = exact_quantiles(cat, "amt", [0.5], ["category"]).select(
        "category", F.col("value").alias("median_amount"))
    out = agg.join(med, "category", "left")
    return out.select(
        "category", "transaction_count", "fraud_count",
        F.bround(F.col("fraud_count") / F.col("transaction_count"), 4).alias("fraud_rate"),
        F.bround("avg_amount", 4).cast("double").alias("avg_amount"),
        F.bround("median_amount", 4).alias("median_amount"),
    ).orderBy(F.desc("fraud_rate"), "category")


def category_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which spending categories have the highest fraud rate."""
    return category_report(transactions(spark, data_dir))


def merchant_report(df: DataFrame, min_rows: int = 5) -> DataFrame:
    g = df.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(
        *_rate_aggs(), F.avg("amt").alias("avg_amount"))
    return _with_rate(g.where(F.col("count") >= min_rows)).select(
        "merchant", "count", "fraud_count", R, "avg_amount")


def merchant_risk_summary(df: DataFrame, min_rows: int = 5) -> DataFrame:
    """One row: merchants listed, how many had fraud, their unweighted mean
    rate, and distinct merchants overall."""
    g = df.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(*_rate_aggs())
    listed = F.col("count") >= min_rows
    return g.agg(
        F.sum(F.when(listed, 1).otherwise(0)).cast("long").alias("merchants_listed"),
        F.sum(F.when(listed & (F.col("fraud_count") > 0), 1).otherwise(0)).cast("long")
        .alias("merchants_with_fraud"),
        F.avg(F.when(listed, F.col("fraud_count") / F.col("count"))).alias("mean_fraud_rate"),
        F.count(F.lit(1)).alias("distinct_merchants"))


def merchant_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and mean amount per merchant with at least five rows."""
    return merchant_report(transactions(spark, data_dir))


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant risk in one row: merchants listed, with fraud, their mean rate, and all merchants."""
    return merchant_risk_summary(transactions(spark, data_dir))


def exposed_merchants(df: DataFrame, hours: int = 720) -> DataFrame:
    """Merchants where cards were used in the ``hours`` before their first fraud.

    A card's rows at a merchant are reduced to one before cards are counted, so
    a busy card or merchant is never held whole.
    """
    df = df.where(F.col("cc_num").isNotNull()).select("merchant", "cc_num", "trans_date_trans_time", "is_fraud")
    first = df.where("is_fraud = 1").groupBy("cc_num").agg(F.min("trans_date_trans_time").alias("_fraud"))
    at = F.col("trans_date_trans_time")
    exposed = F.when((at >= F.col("_fraud") - F.expr(f"INTERVAL {int(hours)} HOURS")) & (at < F.col("_fraud")), at)
    cards = df.join(first, "cc_num", "left").groupBy("merchant", "cc_num").agg(
        F.min(exposed).alias("_from"), F.max(exposed).alias("_to"))
    return cards.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("cards"), F.count("_from").alias("exposed_cards"),
        (F.count("_from") / F.count(F.lit(1))).alias("exposed_share"),
        F.min("_from").alias("first_exposure"), F.max("_to").alias("last_exposure")).where("exposed_cards > 0")


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where card data may have been stolen: merchants used within 30 days before a card's first fraud."""
    return exposed_merchants(transactions(spark, data_dir))


MERCHANT_SUMMARY_SQL = """
WITH m AS (SELECT merchant, count(*) AS n, avg(is_fraud) AS rate FROM card_transactions GROUP BY merchant)
SELECT count(*) FILTER (WHERE n >= 5) AS merchants_listed,
       count(*) FILTER (WHERE n >= 5 AND rate > 0) AS merchants_with_fraud,
       avg(rate) FILTER (WHERE n >= 5) AS mean_fraud_rate, count(*) AS distinct_merchants
FROM m
"""

COMPROMISE_POINTS_SQL = """
WITH f AS (SELECT cc_num, min(trans_date_trans_time) AS fraud FROM card_transactions WHERE is_fraud = 1 GROUP BY cc_num),
t AS (SELECT merchant, t.cc_num, trans_date_trans_time AS seen,
             coalesce(seen >= fraud - INTERVAL 720 HOUR AND seen < fraud, false) AS exposed
      FROM card_transactions t LEFT JOIN f ON t.cc_num = f.cc_num WHERE t.cc_num IS NOT NULL)
SELECT merchant, count(DISTINCT cc_num) AS cards, count(DISTINCT cc_num) FILTER (WHERE exposed) AS exposed_cards,
       count(DISTINCT cc_num) FILTER (WHERE exposed) / count(DISTINCT cc_num) AS exposed_share,
       min(seen) FILTER (WHERE exposed) AS first_exposure, max(seen) FILTER (WHERE exposed) AS last_exposure
FROM t GROUP BY merchant HAVING count(*) FILTER (WHERE exposed) > 0
"""


def card_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and fraud share per card."""
    df = transactions(spark, data_dir).where(F.col("cc_num").isNotNull())
    return df.groupBy("cc_num").agg(F.count(F.lit(1)).alias("transactions"),
                                    F.avg("is_fraud").alias("fraud_share"))


def rate_by_state(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Fraud rate per state for states with at least ten transactions."""
    df = transactions(spark, data_dir).withColumn("state", C.norm_upper("state"))
    g = df.where(F.col("state").isNotNull()).groupBy("state").agg(*_rate_aggs())
    return _with_rate(g.where(F.col("count") >= min_rows)).orderBy(F.desc(R), "state")


# --------------------------------------------------------------------------- overview

def overview(df: DataFrame, copy_key: str = "record_index") -> DataFrame:
    nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0))
    fraud = F.col("is_fraud") == 1
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(F.when(fraud, 1).otherwise(0)).cast("long").alias("fraud_rows"),
        F.min("trans_date_trans_time").alias("first_time"),
        F.max("trans_date_trans_time").alias("last_time"),
        F.avg("amt").alias("mean_amount"),
        F.sum(F.when(fraud, F.col("amt"))).alias("total_fraud_amount"),
        F.avg(F.when(fraud, F.col("amt"))).alias("mean_fraud_amount"),
        F.sum(nulls).alias("_null_cells"),
        F.countDistinct(copy_key).alias("_distinct"),
    ).select(
        "total_rows", "fraud_rows", (F.col("fraud_rows") / F.col("total_rows")).alias("fraud_rate"),
        "first_time", "last_time", "mean_amount", "total_fraud_amount", "mean_fraud_amount",
        (F.lit(100.0) * F.col("_null_cells") / (F.col("total_rows") * len(df.columns)))
        .alias("missing_pct"),
        (F.col("total_rows") - F.col("_distinct")).alias("duplicate_rows"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, fraud count and rate, time range, amounts, missing share, duplicates."""
    return overview(transactions(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and shares per value of the label, category, gender and state."""
    df = transactions(spark, data_dir)
    pairs = C.tagged([("is_fraud", F.col("is_fraud").cast("string")),
                      ("category", C.norm_lower("category")),
                      ("gender", C.norm_upper("gender")),
                      ("state", C.norm_upper("state"))], ["column_name", "value"])
    long = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return g.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("column_name")))


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of amounts."""
    df = transactions(spark, data_dir)
    st = df.agg(F.count("amt").alias("count"), F.avg("amt").alias("mean"),
                F.stddev_samp("amt").alias("std"), F.min("amt").alias("min"),
                F.max("amt").alias("max"))
    q = quantiles(df, "amt", [0.25, 0.5, 0.75])
    return st.select("count", "mean", "std", "min", F.lit(q[0.25]).cast("double").alias("q25"),
                     F.lit(q[0.5]).cast("double").alias("median"),
                     F.lit(q[0.75]).cast("double").alias("q75"), "max")


def _classes(spark: SparkSession) -> DataFrame:
    return spark.range(2).select(F.col("id").cast("int").alias("is_fraud"))


def amount_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics of fraudulent versus legitimate transactions."""
    df = transactions(spark, data_dir).where(F.col("amt").isNotNull())
    g = df.groupBy("is_fraud").agg(F.count("amt").alias("count"), F.avg("amt").alias("mean"),
                                   F.stddev_pop("amt").alias("std_pop"), F.min("amt").alias("min"),
                                   F.max("amt").alias("max"))
    med = exact_quantiles(df, "amt", [0.5], ["is_fraud"]).select(
        "is_fraud", F.col("value").alias("median"))
    out = _classes(spark).join(g, "is_fraud", "left").join(med, "is_fraud", "left")
    zero = [F.coalesce(F.col(c), F.lit(0.0)).alias(c)
            for c in ("mean", "median", "std_pop", "min", "max")]
    return out.select("is_fraud", F.coalesce("count", F.lit(0)).cast("long").alias("count"), *zero)


def _equal_width_bin(x: Column, lo: float, w: float, bins: int) -> Column:
    """Left-closed bin index; the exact edge comparison fixes float rounding
    of the division, and the maximum falls in the last bin."""
    if w == 0:
        return F.lit(0)
    b = F.floor((x - F.lit(lo)) / F.lit(w))
    b = F.when(x < F.lit(lo) + b * F.lit(w), b - 1).when(
        x >= F.lit(lo) + (b + 1) * F.lit(w), b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Exact equal-width histogram of amounts, overall and by class."""
    df = transactions(spark, data_dir).where(F.col("amt").isNotNull())
    st = scalars(df, F.min("amt").alias("lo"), F.max("amt").alias("hi"))
    if st["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count_all bigint, "
                                         "count_legit bigint, count_fraud bigint")
    lo, w = st["lo"], (st["hi"] - st["lo"]) / bins
    g = df.withColumn("bin", _equal_width_bin(F.col("amt"), lo, w, bins)).groupBy("bin").agg(
        F.count(F.lit(1)).alias("count_all"),
        F.sum(F.when(F.col("is_fraud") == 0, 1).otherwise(0)).cast("long").alias("count_legit"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("count_fraud"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(g, "bin", "left")
    return out.select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("count_all", "count_legit", "count_fraud")])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class quartiles, 1.5·IQR whiskers and outlier counts of amounts."""
    df = transactions(spark, data_dir).where(F.col("amt").isNotNull())
    q = exact_quantiles(df, "amt", [0.25, 0.5, 0.75], ["is_fraud"])
    q = q.groupBy("is_fraud").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value")).toDF(
        "is_fraud", "q1", "median", "q3")
    q = q.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = df.join(q, "is_fraud")
    a = F.col("amt")
    return j.groupBy("is_fraud", "q1", "median", "q3").agg(
        F.min(F.when(a >= F.col("_lf"), a)).alias("lower_whisker"),
        F.max(F.when(a <= F.col("_uf"), a)).alias("upper_whisker"),
        F.sum(F.when((a < F.col("_lf")) | (a > F.col("_uf")), 1).otherwise(0)).cast("long")
        .alias("outliers"))


def rate_by_amount_bin(spark: SparkSession, data_dir: str, bins: int = 20,
                       min_distance_rows: int = 10) -> DataFrame:
    """Fraud rate over 20 equal-width right-closed bins of amount and distance."""
    df = transactions(spark, data_dir).withColumn(
        "distance", C.haversine_km("lat", "long", "merch_lat", "merch_long"))
    st = scalars(df, F.min("amt").alias("a0"), F.max("amt").alias("a1"),
                 F.min("distance").alias("d0"), F.max("distance").alias("d1"))
    parts = []
    for var, col, lo, hi in (("amount", "amt", st["a0"], st["a1"]),
                             ("distance", "distance", st["d0"], st["d1"])):
        if lo is None:
            continue
        w = (hi - lo) / bins
        x = F.col(col)
        b = F.lit(0) if w == 0 else F.ceil((x - F.lit(lo)) / F.lit(w)) - 1
        b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")
        g = (df.where(x.isNotNull()).withColumn("bin", b).groupBy("bin").agg(*_rate_aggs())
             .select(F.lit(var).alias("variable"), "bin",
                     (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                     (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
                     "count", "fraud_count"))
        if var == "distance":
            g = g.where(F.col("count") >= min_distance_rows)
        parts.append(g)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _with_rate(out)


def rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate overall and by hour, weekday (Monday = 0) and month, in one scan."""
    df = transactions(spark, data_dir)
    t = F.col("trans_date_trans_time")
    dims = C.tagged([("all", F.lit(None).cast("int")), ("hour", F.hour(t)),
                     ("day_of_week", C.weekday_monday0(t)), ("month", F.month(t))],
                    ["dimension", "value"])
    long = df.select("is_fraud", F.explode(dims).alias("d")).select("is_fraud", "d.*")
    return _with_rate(long.groupBy("dimension", "value").agg(*_rate_aggs()))


def rate_by_segment(spark: SparkSession, data_dir: str, as_of: str = "2026-07-15") -> DataFrame:
    """Rates in and outside business hours and by distance band; class means."""
    df = transactions(spark, data_dir)
    d = C.haversine_km("lat", "long", "merch_lat", "merch_long")
    age = C.age_in_days_years("dob", as_of)
    h = F.hour("trans_date_trans_time")
    fr, legit = F.col("is_fraud") == 1, F.col("is_fraud") == 0
    return df.select("is_fraud", d.alias("d"), age.alias("age"), h.alias("h")).agg(
        F.avg(F.when(F.col("h").between(9, 17), F.col("is_fraud"))).alias("rate_business_hours"),
        F.avg(F.when(~F.col("h").between(9, 17), F.col("is_fraud"))).alias("rate_outside_business_hours"),
        F.avg(F.when(F.col("d") < 10, F.col("is_fraud"))).alias("rate_under_10km"),
        F.avg(F.when(F.col("d") > 100, F.col("is_fraud"))).alias("rate_over_100km"),
        F.avg(F.when(fr, F.col("d"))).alias("mean_distance_fraud"),
        F.avg(F.when(legit, F.col("d"))).alias("mean_distance_legit"),
        F.avg(F.when(fr, F.col("age"))).alias("mean_age_fraud"),
        F.avg(F.when(legit, F.col("age"))).alias("mean_age_legit"),
        F.max("d").alias("max_distance")).select(
        *[F.col(c).cast("double") for c in (
            "rate_business_hours", "rate_outside_business_hours", "rate_under_10km",
            "rate_over_100km", "mean_distance_fraud", "mean_distance_legit",
            "mean_age_fraud", "mean_age_legit", "max_distance")])


def age_group(age: Column) -> Column:
    expr = None
    for lo, hi, label in S.AGE_GROUPS:
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rate_by_demographic(spark: SparkSession, data_dir: str, as_of: str = "2026-07-15") -> DataFrame:
    """Fraud rate by gender, job and age group, keeping empty age groups."""
    df = transactions(spark, data_dir)
    ag = age_group(C.age_in_days_years("dob", as_of))
    dims = C.tagged([("gender", C.norm_upper("gender")), ("job", F.col("job")), ("age_group", ag)],
                    ["dimension", "value"])
    long = df.select("is_fraud", F.explode(dims).alias("d")).select("is_fraud", "d.*").where(
        F.col("value").isNotNull())
    g = long.groupBy("dimension", "value").agg(*_rate_aggs())
    labels = spark.createDataFrame([("age_group", lab) for _, _, lab in S.AGE_GROUPS],
                                   "dimension string, value string")
    g = g.join(labels, ["dimension", "value"], "full")
    g = g.select("dimension", "value", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                 F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"))
    return g.withColumn(R, F.bround(F.try_divide(F.col("fraud_count"), F.col("count")), 4))


def fraud_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common category and hour among fraudulent transactions."""
    df = transactions(spark, data_dir).where(F.col("is_fraud") == 1)
    hour = F.hour("trans_date_trans_time")
    dims = C.tagged([("c", C.norm_lower("category"), F.lit(None).cast("int")),
                     ("h", F.lit(None).cast("string"), hour)], ["d", "v", "h"])
    long = df.select(F.explode(dims).alias("x")).select("x.*").where(
        F.col("v").isNotNull() | F.col("h").isNotNull())
    counts = long.groupBy("d", "v", "h").count()
    best = F.struct(-F.col("count"), F.col("v"), F.col("h"))
    return counts.agg(
        F.min_by(F.when(F.col("d") == "c", F.col("v")), F.when(F.col("d") == "c", best))
        .alias("top_category"),
        F.min_by(F.when(F.col("d") == "h", F.col("h")), F.when(F.col("d") == "h", best))
        .alias("top_hour"))


def geographic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box, centroid and spread of customer locations, overall and for frauds."""
    df = transactions(spark, data_dir).where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    fr = F.col("is_fraud") == 1
    a = df.agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
               F.min("long").alias("min_long"), F.max("long").alias("max_long"),
               F.avg("lat").alias("center_lat"), F.avg("long").alias("center_long"),
               F.sqrt(F.var_pop("lat") + F.var_pop("long")).alias("spread"),
               F.avg(F.when(fr, F.col("lat"))).alias("fraud_center_lat"),
               F.avg(F.when(fr, F.col("long"))).alias("fraud_center_long"),
               F.sqrt(F.var_pop(F.when(fr, F.col("lat"))) + F.var_pop(F.when(fr, F.col("long"))))
               .alias("fraud_spread"))
    return a.select(*[F.col(c) for c in a.columns[:7]],
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in a.columns[7:]])


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and money volumes of fraud versus legitimate transactions."""
    df = transactions(spark, data_dir)
    fr, legit = F.col("is_fraud") == 1, F.col("is_fraud") == 0
    a = df.agg(F.count(F.lit(1)).alias("total_count"),
               F.sum(F.when(fr, 1).otherwise(0)).cast("long").alias("fraud_count"),
               F.sum("amt").alias("total_volume"),
               F.coalesce(F.sum(F.when(fr, F.col("amt"))), F.lit(0.0)).alias("fraud_volume"),
               F.avg(F.when(legit, F.col("amt"))).alias("mean_amount_legit"),
               F.avg(F.when(fr, F.col("amt"))).alias("mean_amount_fraud"))
    return a.select("total_count", "fraud_count",
                    (F.col("fraud_count") / F.col("total_count")).alias("fraud_rate"),
                    "total_volume", "fraud_volume", F.col("fraud_volume").alias("losses_prevented"),
                    "mean_amount_legit", "mean_amount_fraud",
                    F.when(F.col("total_volume") != 0,
                           F.col("fraud_volume") / F.col("total_volume")).alias("fraud_volume_share"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and frauds per clock hour of the timeline."""
    df = transactions(spark, data_dir)
    return df.groupBy(F.date_trunc("hour", "trans_date_trans_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("frauds"))


# --------------------------------------------------------------------------- tests

def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided rank test of fraud versus legitimate amounts (normal approximation
    with tie and continuity corrections). Ranks come from the distributed
    per-value running counts; only the final row is finished on the driver."""
    df = transactions(spark, data_dir).where(F.col("amt").isNotNull())
    r = value_ranks(df, "amt", sums={"c1": (F.col("is_fraud") == 0).cast("long"),
                                      "c2": (F.col("is_fraud") == 1).cast("long")})
    avg_rank = F.col("below") + (F.col("cnt") + 1) / 2
    st = scalars(r, F.sum(F.col("c1") * avg_rank).alias("r1"), F.sum("c1").alias("n1"),
                 F.sum("c2").alias("n2"),
                 F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("ties"))
    n1, n2 = float(st["n1"] or 0), float(st["n2"] or 0)
    schema = "u_statistic double, z double, p_value double, significant boolean"
    if n1 == 0 or n2 == 0:
        return spark.createDataFrame([(None, None, None, None)], schema)
    n = n1 + n2
    u = st["r1"] - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12 * ((n + 1) - st["ties"] / (n * (n - 1)))
    sigma = math.sqrt(var) if var > 0 else 0.0
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma if sigma > 0 else None
    p = min(1.0, math.erfc(z / math.sqrt(2))) if z is not None else None
    return spark.createDataFrame([(float(u), z, p, (p < 0.05) if p is not None else None)], schema)


def chi2_survival(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution: the regularised upper
    incomplete gamma Q(dof/2, x/2), by series or continued fraction."""
    a, x = dof / 2.0, x / 2.0
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = s = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            s += term
            if abs(term) < abs(s) * 1e-15:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - gln))
    b = x + 1 - a
    c = 1e300
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        h *= d * c
        if abs(d * c - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence between category and fraud label."""
    df = transactions(spark, data_dir).withColumn("category", C.norm_lower("category")) \
        .where(F.col("category").isNotNull())
    # One row per category with both class counts: the zero cells of the
    # contingency table are explicit without pairing categories and classes.
    rows = df.groupBy("category").agg(
        F.sum(F.when(F.col("is_fraud") == 0, 1).otherwise(0)).cast("double").alias("o0"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("double").alias("o1"))
    rt = F.col("o0") + F.col("o1")
    cells = rows.select(F.explode(C.tagged([(0, F.col("o0"), rt), (1, F.col("o1"), rt)],
                                           ["is_fraud", "o", "rt"])).alias("c")).select("c.*")
    cells = cells.withColumn("ct", F.sum("o").over(Window.partitionBy("is_fraud"))) \
        .where(F.col("ct") > 0)
    st = scalars(cells, F.count_distinct(F.col("rt")).alias("_unused"),
                 F.sum(F.when(F.col("is_fraud") == 0, 1).otherwise(0)).alias("k"),
                 F.countDistinct("is_fraud").alias("m"), F.sum("o").alias("n"))
    st["k"] = scalars(rows, F.count(F.lit(1)).alias("k"))["k"]
    k, m = st["k"] or 0, st["m"] or 0
    dof = (k - 1) * (m - 1)
    schema = "chi2 double, dof int, p_value double"
    if not st["n"] or dof <= 0:
        return spark.createDataFrame([(0.0 if st["n"] else None, max(dof, 0), 1.0 if st["n"] else None)],
                                     schema)
    e = F.col("rt") * F.col("ct") / F.lit(float(st["n"]))
    diff = F.abs(F.col("o") - e)
    c = F.least(F.lit(0.5), diff) if dof == 1 else F.lit(0.0)
    chi2 = scalars(cells, F.sum(F.pow(diff - c, 2) / e).alias("chi2"))["chi2"]
    return spark.createDataFrame([(float(chi2), int(dof), chi2_survival(chi2, dof))], schema)


CORRELATION_COLUMNS = ["amt", "lat", "long", "city_pop", "merch_lat", "merch_long", "is_fraud"]


def correlations(df: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one
    aggregate; null for fewer than two rows or a constant side."""
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            k = f"{i}_{cols.index(y)}"
            aggs += [F.regr_sxy(y, x).alias(f"sxy_{k}"), F.regr_sxx(y, x).alias(f"sxx_{k}"),
                     F.regr_syy(y, x).alias(f"syy_{k}"), F.regr_count(y, x).alias(f"n_{k}")]
    row = d.agg(*aggs)
    items = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = min(i, j), max(i, j)
            k = f"{a}_{b}"
            r = F.when((F.col(f"n_{k}") >= 2) & (F.col(f"sxx_{k}") > 0) & (F.col(f"syy_{k}") > 0),
                       F.col(f"sxy_{k}") / F.sqrt(F.col(f"sxx_{k}") * F.col(f"syy_{k}")))
            items.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
    return row.select(F.explode(F.array(*items)).alias("p")).select("p.*")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of numeric transaction columns."""
    return correlations(transactions(spark, data_dir))


def correlation_ranking(spark: SparkSession, data_dir: str, top: int = 10,
                        strong: float = 0.7) -> DataFrame:
    """Top features by |r| with the label, and strongly correlated pairs."""
    m = correlations(transactions(spark, data_dir))
    order = {c: i for i, c in enumerate(CORRELATION_COLUMNS)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    label = (m.where((F.col("y") == "is_fraud") & (F.col("x") != "is_fraud") & F.col("r").isNotNull())
             .withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.abs("r")), "x")))
             .where(F.col("rank") <= top)
             .select(F.lit("label").alias("kind"), "x", "y", "r", F.col("rank").cast("int")))
    pairs = (m.where((F.col("x") != "is_fraud") & (F.col("y") != "is_fraud")
                     & (pos[F.col("x")] < pos[F.col("y")]) & (F.abs("r") > strong))
             .select(F.lit("pair").alias("kind"), "x", "y", "r", F.lit(None).cast("int").alias("rank")))
    return label.unionByName(pairs)


# --------------------------------------------------------------------------- top-k, extremes, sample

def top_k_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 cards and merchants and top 10 jobs by fraud rate; top 10 states by volume."""
    df = transactions(spark, data_dir)
    lists = [("cards", F.col("cc_num"), 20, "rate"), ("merchants", F.col("merchant"), 20, "rate"),
             ("jobs", F.col("job"), 10, "rate"), ("states", C.norm_upper("state"), 10, "count")]
    out = None
    for name, key, k, kind in lists:
        g = df.select(key.alias("key_value"), "is_fraud").where(F.col("key_value").isNotNull()) \
            .groupBy("key_value").agg(F.avg("is_fraud").alias("rate"), F.count(F.lit(1)).alias("count"))
        top = g.select("key_value", F.col(kind).cast("double").alias("value")) \
            .orderBy(F.desc("value"), "key_value").limit(k)
        top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("value"), "key_value"))) \
            .select(F.lit(name).alias("list_name"), F.col("rank").cast("int"), "key_value", "value")
        out = top if out is None else out.unionByName(top)
    return out


def arg_extremes(spark: SparkSession, data_dir: str, as_of: str = "2026-07-15") -> DataFrame:
    """Riskiest and safest value of each dimension by fraud rate; ties to the
    smallest value as text."""
    df = transactions(spark, data_dir)
    t = F.col("trans_date_trans_time")
    dims = C.tagged([("hour", F.hour(t).cast("string")),
                     ("day_of_week", C.weekday_monday0(t).cast("string")),
                     ("category", C.norm_lower("category")),
                     ("gender", C.norm_upper("gender")),
                     ("age_group", age_group(C.age_in_days_years("dob", as_of)))],
                    ["dimension", "value"])
    long = df.select("is_fraud", F.explode(dims).alias("d")).select("is_fraud", "d.*") \
        .where(F.col("value").isNotNull())
    rates = long.groupBy("dimension", "value").agg(F.avg("is_fraud").alias("rate"))
    return rates.groupBy("dimension").agg(
        F.min_by("value", F.struct(-F.col("rate"), F.col("value"))).alias("riskiest"),
        F.min_by("value", F.struct(F.col("rate"), F.col("value"))).alias("safest"),
        F.max("rate").alias("max_rate"), F.min("rate").alias("min_rate"))


def stable_sample(df: DataFrame, n: int, key: str = "record_index", seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a hash of the key: the same rows on
    every run and under any partitioning. Each task keeps its own top n before
    the merge, so no task holds more than n rows per input partition."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def map_sample(spark: SparkSession, data_dir: str, legit_rows: int = 1000) -> DataFrame:
    """Every located fraud plus a stable sample of located legitimate rows."""
    df = distinct_transactions(spark, data_dir).where(
        F.col("lat").isNotNull() & F.col("long").isNotNull()).select(
        "record_index", "lat", "long", "is_fraud")
    return df.where(F.col("is_fraud") == 1).unionByName(
        stable_sample(df.where(F.col("is_fraud") == 0), legit_rows))


APPROX_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate amount quantiles per category and over all rows ('ALL').
    Each group keeps a bounded sketch (rank error at most n / accuracy) that
    is merged map-side, so no exact value buffer grows with the table; the
    returned values are amounts that occur in the group."""
    df = transactions(spark, data_dir).where(F.col("amt").isNotNull())
    g = df.select(F.explode(F.array(C.norm_lower("category"), F.lit("ALL"))).alias("category"), "amt") \
        .where(F.col("category").isNotNull())
    q = g.groupBy("category").agg(F.percentile_approx("amt", APPROX_LEVELS, accuracy).alias("v"))
    return q.select("category", F.explode(F.arrays_zip(
        F.array(*[F.lit(x) for x in APPROX_LEVELS]).alias("q"), F.col("v").alias("value"))).alias("z")) \
        .select("category", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


# Reference SQL (DuckDB dialect) stating what some reports return; tests run
# each over the same parquet tables and compare with the Spark result.

CATEGORY_RISK_REPORT_SQL = """
WITH t AS (SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, amt, is_fraud
           FROM card_transactions)
SELECT category, count(*) AS transaction_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       round_even(count(*) FILTER (WHERE is_fraud = 1) / count(*), 4) AS fraud_rate,
       round_even(avg(amt), 4) AS avg_amount, round_even(quantile_cont(amt, 0.5), 4) AS median_amount
FROM t WHERE category IS NOT NULL GROUP BY category
"""

RATE_BY_STATE_SQL = """
WITH t AS (SELECT upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS state, is_fraud
           FROM card_transactions)
SELECT state, count(*) AS count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM t WHERE state IS NOT NULL GROUP BY state HAVING count(*) >= 10
"""

BUSINESS_IMPACT_SQL = """
SELECT count(*) AS total_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate,
       sum(amt) AS total_volume, coalesce(sum(amt) FILTER (WHERE is_fraud = 1), 0) AS fraud_volume,
       coalesce(sum(amt) FILTER (WHERE is_fraud = 1), 0) AS losses_prevented,
       avg(amt) FILTER (WHERE is_fraud = 0) AS mean_amount_legit,
       avg(amt) FILTER (WHERE is_fraud = 1) AS mean_amount_fraud,
       CASE WHEN sum(amt) = 0 THEN NULL ELSE coalesce(sum(amt) FILTER (WHERE is_fraud = 1), 0) / sum(amt) END
           AS fraud_volume_share
FROM card_transactions
"""

CARD_RISK_REPORT_SQL = """
SELECT cc_num, count(*) AS transactions, avg(is_fraud) AS fraud_share
FROM card_transactions WHERE cc_num IS NOT NULL GROUP BY cc_num
"""

MERCHANT_RISK_REPORT_SQL = """
SELECT merchant, count(*) AS count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate, avg(amt) AS avg_amount
FROM card_transactions WHERE merchant IS NOT NULL GROUP BY merchant HAVING count(*) >= 5
"""

HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', trans_date_trans_time) AS hour_start, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds
FROM card_transactions GROUP BY 1
"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'is_fraud' AS column_name, CAST(is_fraud AS VARCHAR) AS value FROM card_transactions
  UNION ALL SELECT 'category', lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) FROM card_transactions
  UNION ALL SELECT 'gender', upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) FROM card_transactions
  UNION ALL SELECT 'state', upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) FROM card_transactions)
SELECT column_name, value, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM v WHERE value IS NOT NULL GROUP BY column_name, value
"""

RATE_BY_TIME_SQL = """
WITH d AS (
  SELECT 'all' AS dimension, CAST(NULL AS INTEGER) AS value, is_fraud FROM card_transactions
  UNION ALL SELECT 'hour', hour(trans_date_trans_time), is_fraud FROM card_transactions
  UNION ALL SELECT 'day_of_week', isodow(trans_date_trans_time) - 1, is_fraud FROM card_transactions
  UNION ALL SELECT 'month', month(trans_date_trans_time), is_fraud FROM card_transactions)
SELECT dimension, value, count(*) AS count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM d GROUP BY dimension, value
"""

AMOUNT_DESCRIBE_SQL = """
SELECT count(amt) AS count, avg(amt) AS mean, stddev_samp(amt) AS std, min(amt) AS min,
       quantile_cont(amt, 0.25) AS q25, quantile_cont(amt, 0.5) AS median,
       quantile_cont(amt, 0.75) AS q75, max(amt) AS max
FROM card_transactions
"""

AMOUNT_STATS_BY_CLASS_SQL = """
WITH g AS (SELECT is_fraud, count(*) AS count, avg(amt) AS mean, quantile_cont(amt, 0.5) AS median,
                  stddev_pop(amt) AS std_pop, min(amt) AS min, max(amt) AS max
           FROM card_transactions WHERE amt IS NOT NULL GROUP BY is_fraud)
SELECT c.is_fraud, coalesce(g.count, 0) AS count, coalesce(g.mean, 0) AS mean,
       coalesce(g.median, 0) AS median, coalesce(g.std_pop, 0) AS std_pop,
       coalesce(g.min, 0) AS min, coalesce(g.max, 0) AS max
FROM (VALUES (0), (1)) c(is_fraud) LEFT JOIN g USING (is_fraud)
"""

FRAUD_MODES_SQL = """
WITH f AS (SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS c,
                  hour(trans_date_trans_time) AS h
           FROM card_transactions WHERE is_fraud = 1)
SELECT (SELECT c FROM f WHERE c IS NOT NULL GROUP BY c ORDER BY count(*) DESC, c LIMIT 1) AS top_category,
       (SELECT h FROM f GROUP BY h ORDER BY count(*) DESC, h LIMIT 1) AS top_hour
"""

GEOGRAPHIC_STATS_SQL = """
WITH g AS (SELECT lat, long, is_fraud FROM card_transactions WHERE lat IS NOT NULL AND long IS NOT NULL)
SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(long) AS min_long, max(long) AS max_long,
       avg(lat) AS center_lat, avg(long) AS center_long, sqrt(var_pop(lat) + var_pop(long)) AS spread,
       coalesce(avg(lat) FILTER (WHERE is_fraud = 1), 0) AS fraud_center_lat,
       coalesce(avg(long) FILTER (WHERE is_fraud = 1), 0) AS fraud_center_long,
       coalesce(sqrt(var_pop(lat) FILTER (WHERE is_fraud = 1) + var_pop(long) FILTER (WHERE is_fraud = 1)), 0)
           AS fraud_spread
FROM g
"""

RATE_BY_DEMOGRAPHIC_SQL = """
WITH t AS (SELECT is_fraud, upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS gender, job,
                  date_diff('day', dob, DATE '2026-07-15') / 365.25 AS age FROM card_transactions),
d AS (SELECT 'gender' AS dimension, gender AS value, is_fraud FROM t
      UNION ALL SELECT 'job', job, is_fraud FROM t
      UNION ALL SELECT 'age_group', CASE WHEN age IS NULL OR age <= 0 OR age > 100 THEN NULL
                                         WHEN age <= 25 THEN '18-25'
                                         WHEN age <= 35 THEN '26-35' WHEN age <= 50 THEN '36-50'
                                         WHEN age <= 65 THEN '51-65' ELSE '65+' END, is_fraud FROM t),
g AS (SELECT dimension, value, count(*) AS count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
      FROM d WHERE value IS NOT NULL GROUP BY dimension, value),
labels AS (SELECT 'age_group' AS dimension, v AS value
           FROM (VALUES ('18-25'), ('26-35'), ('36-50'), ('51-65'), ('65+')) l(v))
SELECT dimension, value, coalesce(count, 0) AS count, coalesce(fraud_count, 0) AS fraud_count,
       round_even(fraud_count / count, 4) AS fraud_rate
FROM g FULL JOIN labels USING (dimension, value)
"""

TOP_K_RISK_SQL = """
WITH l AS (
  SELECT 'cards' AS list_name, cc_num AS key_value, avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) AS value,
         20 AS k FROM card_transactions WHERE cc_num IS NOT NULL GROUP BY cc_num
  UNION ALL SELECT 'merchants', merchant, avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END), 20
         FROM card_transactions WHERE merchant IS NOT NULL GROUP BY merchant
  UNION ALL SELECT 'jobs', job, avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END), 10
         FROM card_transactions WHERE job IS NOT NULL GROUP BY job
  UNION ALL SELECT 'states', s, count(*), 10 FROM (
         SELECT upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS s FROM card_transactions)
         WHERE s IS NOT NULL GROUP BY s),
r AS (SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY value DESC, key_value) AS rank FROM l)
SELECT list_name, CAST(rank AS INTEGER) AS rank, key_value, CAST(value AS DOUBLE) AS value FROM r WHERE rank <= k
"""

BOX_STATS_SQL = """
WITH a AS (SELECT is_fraud, amt FROM card_transactions WHERE amt IS NOT NULL),
q AS (SELECT is_fraud, quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.5) AS median,
             quantile_cont(amt, 0.75) AS q3 FROM a GROUP BY is_fraud)
SELECT is_fraud, q1, median, q3,
       min(amt) FILTER (WHERE amt >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(amt) FILTER (WHERE amt <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE amt < q1 - 1.5 * (q3 - q1) OR amt > q3 + 1.5 * (q3 - q1)) AS outliers
FROM a JOIN q USING (is_fraud) GROUP BY is_fraud, q1, median, q3
"""

DATASET_OVERVIEW_SQL = f"""
WITH n AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
                  min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time,
                  avg(amt) AS mean_amount, sum(amt) FILTER (WHERE is_fraud = 1) AS total_fraud_amount,
                  avg(amt) FILTER (WHERE is_fraud = 1) AS mean_fraud_amount,
                  {" + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in S.TRANSACTION_COLUMNS)} AS null_cells
           FROM card_transactions),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM card_transactions))
SELECT total_rows, fraud_rows, fraud_rows / total_rows AS fraud_rate, first_time, last_time, mean_amount,
       total_fraud_amount, mean_fraud_amount,
       100.0 * null_cells / (total_rows * {len(S.TRANSACTION_COLUMNS)}) AS missing_pct,
       total_rows - distinct_rows AS duplicate_rows
FROM n, d
"""

AMOUNT_HISTOGRAM_SQL = """
WITH a AS (SELECT amt, is_fraud FROM card_transactions WHERE amt IS NOT NULL),
s AS (SELECT min(amt) AS lo, (max(amt) - min(amt)) / 50 AS w FROM a),
b0 AS (SELECT amt, is_fraud, lo, w, CASE WHEN w = 0 THEN 0 ELSE floor((amt - lo) / w) END AS b FROM a, s),
b1 AS (SELECT *, CASE WHEN w = 0 THEN 0 WHEN amt < lo + b * w THEN b - 1
                      WHEN amt >= lo + (b + 1) * w THEN b + 1 ELSE b END AS b2 FROM b0),
g AS (SELECT CAST(least(greatest(b2, 0), 49) AS INTEGER) AS bin, count(*) AS count_all,
             count(*) FILTER (WHERE is_fraud = 0) AS count_legit,
             count(*) FILTER (WHERE is_fraud = 1) AS count_fraud FROM b1 GROUP BY 1)
SELECT CAST(r.i AS INTEGER) AS bin, lo + r.i * w AS lower, lo + (r.i + 1) * w AS upper,
       coalesce(count_all, 0) AS count_all, coalesce(count_legit, 0) AS count_legit,
       coalesce(count_fraud, 0) AS count_fraud
FROM range(50) r(i) CROSS JOIN s LEFT JOIN g ON g.bin = r.i
WHERE s.lo IS NOT NULL
"""

RATE_BY_AMOUNT_BIN_SQL = """
WITH d AS (SELECT is_fraud, amt,
                  2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance
           FROM (SELECT *, pow(sin(radians(merch_lat - lat) / 2), 2)
                          + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2)
                          AS a FROM card_transactions)),
v AS (SELECT 'amount' AS variable, amt AS x, is_fraud FROM d WHERE amt IS NOT NULL
      UNION ALL SELECT 'distance', distance, is_fraud FROM d WHERE distance IS NOT NULL),
s AS (SELECT variable, min(x) AS lo, (max(x) - min(x)) / 20 AS w FROM v GROUP BY variable),
b AS (SELECT v.variable, v.is_fraud, s.lo, s.w,
             CAST(least(greatest(CASE WHEN s.w = 0 THEN 0 ELSE ceil((v.x - s.lo) / s.w) - 1 END, 0), 19) AS INTEGER)
                 AS bin
      FROM v JOIN s USING (variable))
SELECT variable, bin, any_value(lo) + bin * any_value(w) AS lower, any_value(lo) + (bin + 1) * any_value(w) AS upper,
       count(*) AS count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM b GROUP BY variable, bin
HAVING variable = 'amount' OR count(*) >= 10
"""

ARG_EXTREMES_SQL = """
WITH t AS (SELECT is_fraud, CAST(hour(trans_date_trans_time) AS VARCHAR) AS hour,
                  CAST(isodow(trans_date_trans_time) - 1 AS VARCHAR) AS day_of_week,
                  lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
                  upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS gender,
                  date_diff('day', dob, DATE '2026-07-15') / 365.25 AS age FROM card_transactions),
d AS (SELECT 'hour' AS dimension, hour AS value, is_fraud FROM t
      UNION ALL SELECT 'day_of_week', day_of_week, is_fraud FROM t
      UNION ALL SELECT 'category', category, is_fraud FROM t
      UNION ALL SELECT 'gender', gender, is_fraud FROM t
      UNION ALL SELECT 'age_group', CASE WHEN age IS NULL OR age <= 0 OR age > 100 THEN NULL
                                         WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
                                         WHEN age <= 50 THEN '36-50' WHEN age <= 65 THEN '51-65' ELSE '65+' END,
                       is_fraud FROM t),
r AS (SELECT dimension, value, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS rate
      FROM d WHERE value IS NOT NULL GROUP BY dimension, value)
SELECT dimension, arg_min(value, (-rate, value)) AS riskiest, arg_min(value, (rate, value)) AS safest,
       max(rate) AS max_rate, min(rate) AS min_rate
FROM r GROUP BY dimension
"""

RATE_BY_SEGMENT_SQL = """
WITH d AS (SELECT is_fraud, hour(trans_date_trans_time) AS h,
                  2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS dist,
                  date_diff('day', dob, DATE '2026-07-15') / 365.25 AS age
           FROM (SELECT *, pow(sin(radians(merch_lat - lat) / 2), 2)
                          + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2)
                          AS a FROM card_transactions))
SELECT avg(is_fraud) FILTER (WHERE h BETWEEN 9 AND 17) AS rate_business_hours,
       avg(is_fraud) FILTER (WHERE NOT h BETWEEN 9 AND 17) AS rate_outside_business_hours,
       avg(is_fraud) FILTER (WHERE dist < 10) AS rate_under_10km,
       avg(is_fraud) FILTER (WHERE dist > 100) AS rate_over_100km,
       avg(dist) FILTER (WHERE is_fraud = 1) AS mean_distance_fraud,
       avg(dist) FILTER (WHERE is_fraud = 0) AS mean_distance_legit,
       avg(age) FILTER (WHERE is_fraud = 1) AS mean_age_fraud,
       avg(age) FILTER (WHERE is_fraud = 0) AS mean_age_legit,
       max(dist) AS max_distance
FROM d
"""

_CORRELATED = ["amt", "lat", "long", "city_pop", "merch_lat", "merch_long", "is_fraud"]

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({y}, {x}) < 2 OR regr_sxx({y}, {x}) = 0 "
    f"OR regr_syy({y}, {x}) = 0 THEN NULL ELSE corr({y}, {x}) END AS r FROM card_transactions"
    for x in _CORRELATED for y in _CORRELATED)

CORRELATION_RANKING_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
o AS (SELECT *, list_position({[c for c in _CORRELATED]}, x) AS xi, list_position({[c for c in _CORRELATED]}, y) AS yi
      FROM m)
SELECT 'label' AS kind, x, y, r, CAST(rank AS INTEGER) AS rank FROM (
  SELECT x, y, r, row_number() OVER (ORDER BY abs(r) DESC, x) AS rank
  FROM o WHERE y = 'is_fraud' AND x <> 'is_fraud' AND r IS NOT NULL) WHERE rank <= 10
UNION ALL
SELECT 'pair', x, y, r, NULL FROM o
WHERE x <> 'is_fraud' AND y <> 'is_fraud' AND xi < yi AND abs(r) > 0.7
"""
