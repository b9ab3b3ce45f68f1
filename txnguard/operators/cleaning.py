"""Row-level validation and cleaning steps that stand on their own: numeric
coercion of text columns, per-row error lists, feature selection and segment
filters. All are column expressions, so they fuse into the scan's stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import transactions

# Numeric columns of a transaction and the type each is coerced to.
NUMERIC_TARGETS = {"amt": "double", "lat": "double", "long": "double", "merch_lat": "double",
                   "merch_long": "double", "city_pop": "bigint"}

# Fields a record must carry before it is checked for scoring.
ROW_REQUIRED = ["amt", "category", "state", "lat", "long", "merch_lat", "merch_long"]

# Coordinate range checks: column, low, high, message.
COORD_RULES = [
    ("lat", -90, 90, "Latitude must be between -90 and 90"),
    ("long", -180, 180, "Longitude must be between -180 and 180"),
    ("merch_lat", -90, 90, "Merchant latitude must be between -90 and 90"),
    ("merch_long", -180, 180, "Merchant longitude must be between -180 and 180"),
]


def coerce_numeric(df: DataFrame, targets: dict[str, str] | None = None) -> DataFrame:
    """Turn text columns among ``targets`` into numbers; text that is not a
    number becomes null. Columns that are already numeric are left alone."""
    targets = targets or NUMERIC_TARGETS
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in targets.items()
                           if c in fields and not isinstance(fields[c], T.NumericType)})


def error_list(df: DataFrame) -> Column:
    """Array of validation messages for a row: missing required fields, a
    non-positive amount and coordinates out of range (empty when valid)."""
    present = set(df.columns)
    checks = [F.when(F.col(c).isNull(), F.lit(f"Missing required field: {c}"))
              if c in present else F.lit(f"Missing required field: {c}") for c in ROW_REQUIRED]
    if "amt" in present:
        checks.append(F.when(F.col("amt") <= 0, F.lit("Amount must be a positive number")))
    for c, lo, hi, msg in COORD_RULES:
        if c in present:
            checks.append(F.when(~F.col(c).between(lo, hi), F.lit(msg)))
    return F.array_compact(F.array(*checks))


def with_row_errors(df: DataFrame) -> DataFrame:
    return df.withColumn("errors", error_list(df)).withColumn("is_valid", F.size("errors") == 0)


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its validation messages and whether it passes."""
    df = with_row_errors(coerce_numeric(transactions(spark, data_dir)))
    return df.select("record_index", "trans_num", "errors", "is_valid")


def select_features(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    """Keep the listed columns that exist (all numeric columns when none are
    listed), minus ``drop``."""
    if keep is None:
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    cols = [c for c in keep if c in df.columns and c not in set(drop)]
    return df.select(*cols)


def filter_segments(df: DataFrame, fraud: bool | None = None, hours: tuple[int, int] | None = None,
                    max_distance_km: float | None = None, since_hours: float | None = None,
                    as_of: str | None = None, ts: str = "trans_date_trans_time") -> DataFrame:
    """Row filters by class, hour-of-day range (inclusive), distance and a
    trailing period before ``as_of``; each is pushed to the scan when it
    touches stored columns."""
    if fraud is not None:
        df = df.where(F.col("is_fraud") == (1 if fraud else 0))
    if hours is not None:
        df = df.where(F.hour(ts).between(hours[0], hours[1]))
    if max_distance_km is not None:
        df = df.where(F.col("distance_km") <= max_distance_km)
    if since_hours is not None:
        end = F.to_timestamp(F.lit(as_of)) if as_of else F.current_timestamp()
        df = df.where((F.col(ts) >= end - F.make_interval(secs=F.lit(float(since_hours) * 3600)))
                      & (F.col(ts) <= end))
    return df


# Reference SQL (DuckDB dialect) for the per-row error lists.
ROW_ERRORS_SQL = """
SELECT record_index, trans_num, errors, len(errors) = 0 AS is_valid FROM (
  SELECT record_index, trans_num, list_filter([
    CASE WHEN amt IS NULL THEN 'Missing required field: amt' END,
    CASE WHEN category IS NULL THEN 'Missing required field: category' END,
    CASE WHEN state IS NULL THEN 'Missing required field: state' END,
    CASE WHEN lat IS NULL THEN 'Missing required field: lat' END,
    CASE WHEN long IS NULL THEN 'Missing required field: long' END,
    CASE WHEN merch_lat IS NULL THEN 'Missing required field: merch_lat' END,
    CASE WHEN merch_long IS NULL THEN 'Missing required field: merch_long' END,
    CASE WHEN amt <= 0 THEN 'Amount must be a positive number' END,
    CASE WHEN NOT lat BETWEEN -90 AND 90 THEN 'Latitude must be between -90 and 90' END,
    CASE WHEN NOT long BETWEEN -180 AND 180 THEN 'Longitude must be between -180 and 180' END,
    CASE WHEN NOT merch_lat BETWEEN -90 AND 90 THEN 'Merchant latitude must be between -90 and 90' END,
    CASE WHEN NOT merch_long BETWEEN -180 AND 180 THEN 'Merchant longitude must be between -180 and 180' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM card_transactions)
"""
