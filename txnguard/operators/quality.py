"""Data-quality profiling of the raw transaction table.

Every measure is a conditional count in one aggregate over the scan;
quartiles for the outlier fences come from the distributed exact-quantile
helper over an unpivoted copy of the numeric columns (one pass for all of
them), and the per-column results are unpivoted into long tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions import columns as C
from ..functions.stats import exact_quantiles, scalars
from ..sources.tables import transactions

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def missing(df: DataFrame) -> DataFrame:
    """Null count and percentage per column and over all cells ('ALL')."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    items = [(c, F.col(f"n_{i}")) for i, c in enumerate(cols)]
    total = sum((F.col(f"n_{i}") for i in range(len(cols))), F.lit(0))
    items.append(("ALL", total))
    long = row.select("_rows", F.explode(C.tagged(items, ["column_name", "null_count"])).alias("x")) \
        .select("_rows", "x.*")
    denom = F.when(F.col("column_name") == "ALL", F.col("_rows") * len(cols)).otherwise(F.col("_rows"))
    return long.select("column_name", F.col("null_count").cast("long"),
                       F.bround(F.lit(100.0) * F.col("null_count") / denom, 2).alias("null_pct"))


def dq_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per column of the raw transaction table."""
    return missing(transactions(spark, data_dir))


def outliers(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartile fences and outlier counts for every numeric column."""
    cols = numeric_columns(df)
    long = df.select(F.explode(C.tagged([(c, F.col(c).cast("double")) for c in cols],
                                        ["column_name", "v"])).alias("x")).select("x.*")
    q = exact_quantiles(long, "v", [0.25, 0.75], ["column_name"]).collect()
    qs = {}
    for r in q:
        qs.setdefault(r["column_name"], {})[round(r["q"], 6)] = r["value"]
    rows = df.count()
    aggs, meta = [], []
    for i, c in enumerate(cols):
        q1, q3 = qs.get(c, {}).get(0.25), qs.get(c, {}).get(0.75)
        if q1 is None:
            lo = hi = None
            aggs.append(F.lit(0).alias(f"o_{i}"))
        else:
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            x = F.col(c).cast("double")
            aggs.append(F.count_if((x < lo) | (x > hi)).alias(f"o_{i}"))
        meta.append((c, q1, q3, lo, hi))
    counts = df.agg(*aggs).first()
    out = [(c, q1, q3, lo, hi, int(counts[f"o_{i}"]),
            round_half_even(100.0 * counts[f"o_{i}"] / rows, 2) if rows else 0.0)
           for i, (c, q1, q3, lo, hi) in enumerate(meta)]
    schema = ("column_name string, q1 double, q3 double, lower_fence double, upper_fence double, "
              "outlier_count bigint, outlier_pct double")
    return df.sparkSession.createDataFrame(out, schema)


def dq_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile fences and outlier counts per numeric column."""
    return outliers(transactions(spark, data_dir))


def duplicates(df: DataFrame, copy_key: str | None = "record_index",
               card: str = "cc_num", key: str = "trans_num", busy: int = 100) -> DataFrame:
    """Duplicate rows, repeated business keys and cards with more than ``busy`` rows."""
    distinct_rows = F.countDistinct(copy_key) if copy_key else None
    if copy_key is None:
        n_distinct = df.dropDuplicates().count()
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys"),
                 *([distinct_rows.alias("distinct_rows")] if copy_key else []))
    if copy_key is None:
        row = row.withColumn("distinct_rows", F.lit(n_distinct))
    busy_cards = df.where(F.col(card).isNotNull()).groupBy(card).count().agg(
        F.count_if(F.col("count") > busy).alias("cards_over_100"))
    dup = F.col("rows") - F.col("distinct_rows")
    out = row.select(dup.alias("duplicate_rows"),
                     F.bround(F.try_divide(F.lit(100.0) * dup, F.col("rows")), 2).alias("duplicate_pct"),
                     F.col("distinct_rows").alias("unique_rows"),
                     (F.col("rows") - F.col("keys")).alias("trans_num_duplicates"))
    cards = busy_cards.first()["cards_over_100"]
    return out.withColumn("cards_over_100", F.lit(cards).cast("long"))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate rows, repeated business keys and very busy cards."""
    return duplicates(transactions(spark, data_dir))


def _rule_counts(df: DataFrame) -> DataFrame:
    items = []
    for c, lo, hi in S.BUSINESS_RULES:
        x = F.col(c)
        items += [(c, "missing", F.count_if(x.isNull())), (c, "too_low", F.count_if(x < lo)),
                  (c, "too_high", F.count_if(x > hi))]
    n = F.length("cc_num")
    lo, hi = S.CC_NUM_LENGTH
    items += [("cc_num", "missing", F.count_if(F.col("cc_num").isNull())),
              ("cc_num", "too_low", F.count_if(n < lo)), ("cc_num", "too_high", F.count_if(n > hi))]
    row = df.agg(*[e.alias(f"r_{i}") for i, (_, _, e) in enumerate(items)])
    arr = C.tagged([(c, r, F.col(f"r_{i}")) for i, (c, r, _) in enumerate(items)],
                   ["column_name", "rule", "count"])
    return row.select(F.explode(arr).alias("x")).select("x.*")


def business_rules(df: DataFrame) -> DataFrame:
    """(column, rule, count) for every rule broken at least once."""
    return _rule_counts(df).where(F.col("count") > 0)


def dq_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, too-low and too-high counts against the business rules."""
    return business_rules(transactions(spark, data_dir))


def quality_summary(df: DataFrame, copy_key: str | None = "record_index",
                    outlier_rows: list | None = None) -> dict:
    """The inputs and result of the quality score, as Python values
    (``outlier_rows``: the collected outlier table, when already computed)."""
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0))
    st = scalars(df, F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("nulls"),
                 *([F.countDistinct(copy_key).alias("distinct")] if copy_key else []))
    rows = st["rows"]
    if not copy_key:
        st["distinct"] = df.dropDuplicates().count()
    missing_pct = round_half_even(100.0 * (st["nulls"] or 0) / (rows * len(cols)), 2) if rows else 0.0
    dup_pct = round_half_even(100.0 * (rows - st["distinct"]) / rows, 2) if rows else 0.0
    rules = _rule_counts(df).groupBy("column_name").agg(F.sum("count").alias("c")).collect()
    violation_columns = sum(1 for r in rules if r["c"] > 0)
    out = outlier_rows if outlier_rows is not None else outliers(df).collect()
    outlier_columns = sum(1 for r in out if rows and r["outlier_count"] > 0.1 * rows)
    score = max(0.0, 100 - min(2 * missing_pct, 30) - min(1.5 * dup_pct, 20)
                - min(5 * violation_columns, 25) - min(10 * outlier_columns, 25))
    return {"missing_pct": missing_pct, "duplicate_pct": dup_pct,
            "violation_columns": violation_columns, "outlier_columns": outlier_columns,
            "quality_score": float(score), "_outliers": out, "_rules": rules}


def round_half_even(x: float, nd: int) -> float:
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-nd), rounding=ROUND_HALF_EVEN))


def quality_report(df: DataFrame, copy_key: str | None = "record_index", summary: dict | None = None) -> DataFrame:
    s = summary or quality_summary(df, copy_key)
    return df.sparkSession.createDataFrame(
        [(s["missing_pct"], s["duplicate_pct"], s["violation_columns"], s["outlier_columns"],
          s["quality_score"])],
        "missing_pct double, duplicate_pct double, violation_columns int, outlier_columns int, "
        "quality_score double")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the raw transaction table. The per-column detail
    tables (missing values, outlier fences, duplicates, rule violations) and
    the advice rows are written next to it under the quality store."""
    import os
    from ..sources.logs import store_path
    df = transactions(spark, data_dir)
    base = store_path(spark, "quality", data_dir)
    out = outliers(df)
    summary = quality_summary(df, outlier_rows=out.collect())
    for name, table in (("missing", missing(df)), ("outliers", out), ("duplicates", duplicates(df)),
                        ("business_rules", business_rules(df)),
                        ("recommendations", recommendations(df, summary=summary))):
        table.write.mode("overwrite").parquet(os.path.join(base, name))
    quality_report(df, summary=summary).write.mode("overwrite").parquet(os.path.join(base, "report"))
    return spark.read.parquet(os.path.join(base, "report"))


def recommendations(df: DataFrame, copy_key: str | None = "record_index",
                    summary: dict | None = None) -> DataFrame:
    s = summary or quality_summary(df, copy_key)
    recs = []
    if s["missing_pct"] > 5:
        recs.append(("high_missing", None))
    if s["duplicate_pct"] > 1:
        recs.append(("duplicates", None))
    if any(r["c"] > 0 for r in s["_rules"]):
        recs.append(("rule_violations", None))
    high = [r["column_name"] for r in s["_outliers"] if r["outlier_pct"] > 15]
    if high:
        recs.append(("high_outliers", ", ".join(high)))
    if s["quality_score"] < 70:
        recs.append(("low_score", None))
    elif s["quality_score"] < 85:
        recs.append(("fair_score", None))
    return df.sparkSession.createDataFrame(recs, "code string, detail string")


def dq_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice codes from the quality report."""
    return recommendations(transactions(spark, data_dir))


def dimensions(df: DataFrame, copy_key: str | None = "record_index") -> DataFrame:
    """Completeness, validity, consistency, their mean, incomplete and duplicate rows."""
    n = F.count(F.lit(1))
    comp = ["amt", "category", "state", "lat", "long"]
    any_null = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0)) > 0
    distinct = (F.countDistinct(copy_key) if copy_key else F.lit(df.dropDuplicates().count()))
    row = df.agg(n.alias("n"), *[F.count(c).alias(f"c_{c}") for c in comp],
                 F.count_if((F.col("amt") > 0) & (F.col("amt") < 100000)).alias("v_amt"),
                 F.count_if(F.col("lat").between(-90, 90)).alias("v_lat"),
                 F.count_if(F.col("long").between(-180, 180)).alias("v_long"),
                 F.count_if(any_null).alias("rows_with_nulls"), distinct.alias("d"))
    N = F.col("n")
    completeness = sum((F.col(f"c_{c}") for c in comp), F.lit(0)) / (len(comp) * N)
    validity = (F.col("v_amt") + F.col("v_lat") + F.col("v_long")) / (3 * N)
    consistency = 1 - (N - F.col("d")) / N
    out = row.select(completeness.alias("completeness"), validity.alias("validity"),
                     consistency.alias("consistency"), N.alias("total_records"),
                     "rows_with_nulls", (N - F.col("d")).alias("duplicate_records"))
    out = out.withColumn("overall_score", (F.col("completeness") + F.col("validity")
                                           + F.col("consistency")) / 3)
    return out.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
                        ("completeness", "validity", "consistency", "overall_score")],
                      F.col("total_records").cast("long"), F.col("rows_with_nulls").cast("long"),
                      F.col("duplicate_records").cast("long"))


def dq_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard quality dimensions of the raw transaction table."""
    return dimensions(transactions(spark, data_dir))


def profile(df: DataFrame, order: str = "record_index") -> DataFrame:
    """Per column: type, nulls, null share, distinct values, first three values."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
                 *[F.countDistinct(c).alias(f"d_{i}") for i, c in enumerate(cols)]).first()
    first3 = df.orderBy(order).limit(3).select(*[F.col(c).cast("string").alias(c) for c in cols]).collect()
    rows = row["_rows"]
    out = [(c, df.schema[c].dataType.simpleString(), int(row[f"n_{i}"]),
            (row[f"n_{i}"] / rows) if rows else None, int(row[f"d_{i}"]),
            [r[c] for r in first3]) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        out, "column_name string, data_type string, null_count bigint, null_share double, "
             "distinct_count bigint, first_values array<string>")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, distinct values and first values of every column."""
    return profile(transactions(spark, data_dir))


# A decimal number or infinity, with white space around it.
NUMERIC_TEXT = r"[ \t\r\n]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)[ \t\r\n]*"


def column_types(df: DataFrame) -> DataFrame:
    """Type, non-null and distinct values of every column, and whether a text
    column holds numbers only (empty text counts as missing, text beyond the
    range of a double as none). Equal values are joined before they are counted."""
    kinds = dict(df.dtypes)
    values = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string").alias("value"))
        for c, kind in kinds.items()])
    distinct = df.select(F.inline(values)).where("value IS NOT NULL").groupBy("column_name", "value").count()
    text = F.col("value")
    number = text.rlike(f"^{NUMERIC_TEXT}$") & (
        text.rlike("[iI]") | (F.abs(text.try_cast("double")) < F.lit(float("inf"))))
    found = distinct.groupBy("column_name").agg(
        F.sum("count").alias("non_null_count"), F.count(F.lit(1)).alias("distinct_count"),
        F.bool_and(number | (text == "")).alias("numeric"))
    names = df.sparkSession.createDataFrame(list(kinds.items()), "column_name string, data_type string")
    return names.join(found, "column_name", "left").select(
        "column_name", "data_type", F.coalesce("non_null_count", F.lit(0)).alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        F.when(F.col("data_type") == "string", F.coalesce("numeric", F.lit(True))).alias("could_be_numeric"))


def dq_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column's type and whether text columns really hold numbers."""
    return column_types(transactions(spark, data_dir))


DQ_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count(\"{f.name}\") AS non_null_count, "
    f"count(DISTINCT \"{f.name}\") AS distinct_count, "
    + (f"coalesce(bool_and(\"{f.name}\" = '' OR regexp_full_match(\"{f.name}\", '{NUMERIC_TEXT}')), true)"
       if f.dataType.simpleString() == "string" else "CAST(NULL AS BOOLEAN)")
    + " AS could_be_numeric FROM card_transactions" for f in S.TRANSACTION_SCHEMA.fields)


def issue_counts(df: DataFrame, as_of: str = "2026-07-15 00:00:00") -> DataFrame:
    lat, lon = F.col("lat"), F.col("long")
    return df.agg(
        F.count_if(F.col("category").isNull()).alias("missing_category"),
        F.count_if((lat.isNotNull() & ~lat.between(-90, 90)) |
                   (lon.isNotNull() & ~lon.between(-180, 180))).alias("invalid_coordinates"),
        F.count_if(F.col("trans_date_trans_time") > F.to_timestamp(F.lit(as_of))).alias("future_timestamps"),
        F.count_if(F.col("amt") < 0).alias("negative_amounts"))


def dq_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing categories, invalid coordinates, future timestamps, negative amounts."""
    return issue_counts(transactions(spark, data_dir))


# Reference SQL (DuckDB dialect) for the missing-value report, one branch per
# column of the transaction table plus the all-cells row.

DQ_MISSING_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
     f"round_even(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*), 2) AS null_pct "
     f"FROM card_transactions" for c in S.TRANSACTION_COLUMNS]
    + ["SELECT 'ALL', sum(n), round_even(100.0 * sum(n) / (sum(r) * "
       f"{len(S.TRANSACTION_COLUMNS)}), 2) FROM (SELECT count(*) AS r, "
       + " + ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL)" for c in S.TRANSACTION_COLUMNS)
       + " AS n FROM card_transactions)"])

DQ_BUSINESS_RULES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS count "
     f"FROM card_transactions"
     for c, lo, hi in S.BUSINESS_RULES
     for rule, cond in (("missing", f"{c} IS NULL"), ("too_low", f"{c} < {lo}"), ("too_high", f"{c} > {hi}"))]
    + [f"SELECT 'cc_num', '{rule}', count(*) FILTER (WHERE {cond}) FROM card_transactions"
       for rule, cond in (("missing", "cc_num IS NULL"), ("too_low", f"length(cc_num) < {S.CC_NUM_LENGTH[0]}"),
                          ("too_high", f"length(cc_num) > {S.CC_NUM_LENGTH[1]}"))]) + "\n) WHERE count > 0"

DQ_ISSUE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE category IS NULL) AS missing_category,
       count(*) FILTER (WHERE (lat IS NOT NULL AND NOT lat BETWEEN -90 AND 90)
                           OR (long IS NOT NULL AND NOT long BETWEEN -180 AND 180)) AS invalid_coordinates,
       count(*) FILTER (WHERE trans_date_trans_time > TIMESTAMPTZ '2026-07-15 00:00:00+00') AS future_timestamps,
       count(*) FILTER (WHERE amt < 0) AS negative_amounts
FROM card_transactions
"""

DQ_DUPLICATES_SQL = """
WITH n AS (SELECT count(*) AS rows, count(DISTINCT trans_num) AS keys FROM card_transactions),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM card_transactions)),
c AS (SELECT count(*) AS cards_over_100 FROM (
        SELECT cc_num FROM card_transactions WHERE cc_num IS NOT NULL GROUP BY cc_num HAVING count(*) > 100))
SELECT rows - distinct_rows AS duplicate_rows,
       round_even(100.0 * (rows - distinct_rows) / rows, 2) AS duplicate_pct,
       distinct_rows AS unique_rows, rows - keys AS trans_num_duplicates, cards_over_100
FROM n, d, c
"""

DQ_DIMENSIONS_SQL = f"""
WITH n AS (SELECT count(*) AS n,
                  count(amt) + count(category) + count(state) + count(lat) + count(long) AS filled,
                  count(*) FILTER (WHERE amt > 0 AND amt < 100000) + count(*) FILTER (WHERE lat BETWEEN -90 AND 90)
                    + count(*) FILTER (WHERE long BETWEEN -180 AND 180) AS valid,
                  count(*) FILTER (WHERE {" OR ".join(f'"{c}" IS NULL' for c in S.TRANSACTION_COLUMNS)})
                    AS rows_with_nulls
           FROM card_transactions),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM card_transactions)),
s AS (SELECT CASE WHEN n = 0 THEN 0 ELSE filled / (5 * n) END AS completeness,
             CASE WHEN n = 0 THEN 0 ELSE valid / (3 * n) END AS validity,
             CASE WHEN n = 0 THEN 0 ELSE 1 - (n - distinct_rows) / n END AS consistency,
             n, rows_with_nulls, n - distinct_rows AS duplicate_records FROM n, d)
SELECT completeness, validity, consistency, (completeness + validity + consistency) / 3 AS overall_score,
       n AS total_records, rows_with_nulls, duplicate_records FROM s
"""

_OUTLIER_COLUMNS = ["record_index", "amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long",
                    "is_fraud"]

DQ_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM card_transactions WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))
           AS outlier_count,
       round_even(100.0 * (SELECT count(*) FROM card_transactions
                           WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))
                  / (SELECT count(*) FROM card_transactions), 2) AS outlier_pct
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM card_transactions)"""
    for c in _OUTLIER_COLUMNS)

_VIOLATION_CONDITIONS = {
    "amt": "amt IS NULL OR amt < 0.01 OR amt > 10000",
    "lat": "lat IS NULL OR lat < -90 OR lat > 90",
    "long": "long IS NULL OR long < -180 OR long > 180",
    "city_pop": "city_pop IS NULL OR city_pop < 1 OR city_pop > 50000000",
    "cc_num": "cc_num IS NULL OR length(cc_num) < 13 OR length(cc_num) > 19",
}

DATA_QUALITY_REPORT_SQL = f"""
WITH n AS (SELECT count(*) AS rows,
                  {" + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in S.TRANSACTION_COLUMNS)} AS nulls,
                  {" + ".join(f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN 1 ELSE 0 END"
                              for cond in _VIOLATION_CONDITIONS.values())} AS violation_columns
           FROM card_transactions),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM card_transactions)),
o AS (SELECT count(*) FILTER (WHERE outlier_count > 0.1 * (SELECT count(*) FROM card_transactions))
             AS outlier_columns FROM ({DQ_OUTLIERS_SQL})),
p AS (SELECT round_even(100.0 * nulls / (rows * {len(S.TRANSACTION_COLUMNS)}), 2) AS missing_pct,
             round_even(100.0 * (rows - distinct_rows) / rows, 2) AS duplicate_pct,
             CAST(violation_columns AS INTEGER) AS violation_columns, CAST(outlier_columns AS INTEGER) AS outlier_columns
      FROM n, d, o)
SELECT missing_pct, duplicate_pct, violation_columns, outlier_columns,
       greatest(0.0, 100 - least(2 * missing_pct, 30) - least(1.5 * duplicate_pct, 20)
                     - least(5 * violation_columns, 25) - least(10 * outlier_columns, 25)) AS quality_score
FROM p
"""
