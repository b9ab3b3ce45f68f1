"""Stored tables: rerunning a sink changes nothing."""

import os
import shutil

from txnguard.session import current_table, publish_table, read_note
from txnguard.sources import logs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_upsert_is_idempotent_and_replaces_only_logged_dates(spark, odd_dir):
    first = _rows(logs.daily_stats_upsert(spark, odd_dir))
    second = _rows(logs.daily_stats_upsert(spark, odd_dir))
    assert first == second
    assert len({r[0] for r in first}) == len(first)
    logged = {r[0] for r in logs.daily_from_log(spark.read.parquet(
        os.path.join(odd_dir, "prediction_log.parquet"))).select("stat_date").collect()}
    stored_only = {r[0] for r in spark.read.parquet(os.path.join(odd_dir, "daily_statistics.parquet"))
                   .select("stat_date").collect()} - logged
    assert {r[0] for r in first} == logged | stored_only


def test_masked_log_never_shows_full_card_numbers(spark, odd_dir):
    from pyspark.sql import functions as F
    log = spark.read.parquet(os.path.join(odd_dir, "prediction_log.parquet"))
    cards = {r[0] for r in log.select(F.get_json_object("transaction_data", "$.cc_num")).collect()
             if r[0] and len(r[0]) > 4}
    out = logs.sink_masked_log(spark, odd_dir)
    for row in out.select(*[F.col(c).cast("string") for c in out.columns]).collect():
        text = " ".join(v for v in row if v)
        assert not any(c in text for c in cards)


def test_a_crash_while_publishing_leaves_the_version_before(spark, tmp_path):
    path = str(tmp_path / "table")
    assert current_table(spark, path) is None
    for version in range(1, 4):
        publish_table(spark.range(version), path)
        assert current_table(spark, path).count() == version
    # The third version's pointer is lost halfway.
    newest = max("ab", key=lambda slot: read_note(spark, os.path.join(path, f"current-{slot}")))
    shutil.move(os.path.join(path, f"current-{newest}"), str(tmp_path / "lost"))
    assert current_table(spark, path).count() == 2
    publish_table(spark.range(9), path)
    assert current_table(spark, path).count() == 9
