"""Data sets for others to use.

The bundle holds labelled rows with distance and time columns, split into
stratified train / validation / test sets, written by split with a summary.
The segment extracts hold the rows that fraud analysts compare, without the
columns that tell who bought.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..operators.cleaning import select_features
from ..operators.training import stratified
from ..session import work_path, write_note
from ..sources.tables import distinct_transactions, transactions


def bundle(df: DataFrame, out_dir: str) -> DataFrame:
    rows = df.withColumns({
        "distance_km": C.haversine_km("lat", "long", "merch_lat", "merch_long"),
        "hour": F.hour("trans_date_trans_time"),
        "day_of_week": C.weekday_monday0("trans_date_trans_time"),
    })
    rows = stratified(rows, {"validation": 0.2, "test": 0.2}, "train")
    rows.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, "rows"))
    written = df.sparkSession.read.parquet(os.path.join(out_dir, "rows"))
    per = written.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.min("trans_date_trans_time").alias("first_time"), F.max("trans_date_trans_time").alias("last_time"))
    tot = written.agg(F.count(F.lit(1)).alias("n"), F.avg("is_fraud").alias("rate"),
                      F.min("trans_date_trans_time").alias("t0"),
                      F.max("trans_date_trans_time").alias("t1")).first()
    kinds = {"numeric": [], "text": [], "time": [], "other": []}
    for f in written.schema.fields:
        if isinstance(f.dataType, T.NumericType):
            kinds["numeric"].append(f.name)
        elif isinstance(f.dataType, T.StringType):
            kinds["text"].append(f.name)
        elif isinstance(f.dataType, (T.TimestampType, T.DateType)):
            kinds["time"].append(f.name)
        else:
            kinds["other"].append(f.name)
    summary = {"columns": kinds, "fraud_rate": tot["rate"], "rows": tot["n"],
               "time_range": [str(tot["t0"]), str(tot["t1"])]}
    write_note(df.sparkSession, os.path.join(out_dir, "summary"), json.dumps(summary))
    return per


def dataset_bundle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 60/20/20 export of the labelled table with a summary."""
    out = work_path(spark, "bundle")
    return bundle(distinct_transactions(spark, data_dir), out)


EXTRACT_COLUMNS = ["merchant", "category", "amt", "gender", "lat", "long", "is_fraud"]


def extract_segments(df: DataFrame, out_dir: str) -> DataFrame:
    """Write one data set per segment in a single pass over the rows; a row goes
    to every segment it belongs to. Returns all of them with ``segment``."""
    hour = F.hour("trans_date_trans_time")
    km = C.haversine_km("lat", "long", "merch_lat", "merch_long")
    segments = {"fraud": F.col("is_fraud") == 1, "legitimate": F.col("is_fraud") == 0,
                "business_hours": hour.between(9, 17), "after_hours": ~hour.between(9, 17),
                "short_distance": km < 10, "long_distance": km > 100}
    belongs = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in segments.items()]))
    rows = df.withColumn("segment", F.explode(belongs))
    select_features(rows, ["segment", *EXTRACT_COLUMNS]).write.partitionBy("segment").parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir).select("segment", *EXTRACT_COLUMNS)


def segment_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts by class, time of day and distance between customer and merchant."""
    return extract_segments(transactions(spark, data_dir), work_path(spark, "segments"))


# Reference SQL (DuckDB dialect).
SEGMENT_EXTRACTS_SQL = """
WITH t AS (SELECT *, hour(trans_date_trans_time) AS h,
                  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(merch_lat - lat) / 2), 2)
                    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2)))) AS km,
                  lat IS NOT NULL AND long IS NOT NULL AND merch_lat IS NOT NULL AND merch_long IS NOT NULL AS located
           FROM card_transactions)
SELECT segment, merchant, category, amt, gender, lat, long, is_fraud FROM (
  SELECT 'fraud' AS segment, * FROM t WHERE is_fraud = 1
  UNION ALL SELECT 'legitimate', * FROM t WHERE is_fraud = 0
  UNION ALL SELECT 'business_hours', * FROM t WHERE h BETWEEN 9 AND 17
  UNION ALL SELECT 'after_hours', * FROM t WHERE h NOT BETWEEN 9 AND 17
  UNION ALL SELECT 'short_distance', * FROM t WHERE located AND km < 10
  UNION ALL SELECT 'long_distance', * FROM t WHERE located AND km > 100)
"""
