"""Loading the project's tables from a folder of parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one table; projections and filters applied later are
    pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "card_transactions")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prediction_log")


def fraud_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fraud_feedback")


def drop_copies(df: DataFrame, key: str | None = "record_index") -> DataFrame:
    """Remove exact copies of rows.

    Card exports repeat a line exactly, keeping its export line number, so
    deduplicating on ``record_index`` equals deduplicating whole rows while
    hashing one bigint instead of 24 columns. Pass ``key=None`` for tables
    without such a key.
    """
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates([key])


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_transactions with exact copies counted once."""
    return drop_copies(transactions(spark, data_dir))
