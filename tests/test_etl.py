"""The feature table that the batch ETL writes."""

from pyspark.sql import functions as F

from txnguard.operators import features
from txnguard.plans import etl
from txnguard.sources.tables import transactions

FAMILIES = [features.amount_features, features.categorical_flags, features.geo_features, features.location_clusters,
            features.time_features, features.customer_age, features.risk_scores, features.amount_percentiles,
            features.card_velocity, features.card_trailing_counts, features.card_history,
            features.customer_profile_join, features.merchant_profile_join, features.planar_distance, features.epoch_parts]


def test_feature_table_has_all_families(spark, sf_dir, tmp_path):
    clean, _ = etl.etl(transactions(spark, sf_dir), str(tmp_path))
    table = spark.read.parquet(str(tmp_path / "features"))
    for family in FAMILIES:
        assert set(family(spark, sf_dir).columns) <= set(table.columns), family.__name__
    assert table.count() == clean.count() == table.select("record_index").distinct().count()
    assert table.where("cc_num IS NOT NULL AND (transactions_last_day IS NULL OR avg_to_date IS NULL)").count() == 0


def test_joins_carry_no_columns_that_follow_from_a_row_alone(spark):
    shown = "spark.sql.debug.maxToStringFields"
    n = F.col("id")
    rows = spark.range(40).select(
        n.alias("record_index"), (n % 3).cast("string").alias("cc_num"), (n % 4).cast("string").alias("merchant"),
        F.timestamp_seconds(n * 3000).alias("trans_date_trans_time"), (n * 3000).alias("unix_time"),
        (n + 0.5).alias("amt"), F.lit("travel").alias("category"), F.lit("F").alias("gender"), F.lit("TX").alias("state"),
        *(F.lit(10.0).alias(c) for c in ("lat", "long", "merch_lat", "merch_long")), F.lit("75001").alias("zip"),
        F.lit("75002").alias("merch_zipcode"), (n * 100).alias("city_pop"), F.to_date(F.lit("1980-01-01")).alias("dob"),
        (n % 7 == 0).cast("int").alias("is_fraud"))
    table = etl.add_all_features(rows)
    before = spark.conf.get(shown)
    spark.conf.set(shown, "1000")
    above, _, below = table._jdf.queryExecution().optimizedPlan().toString().partition("Join ")
    spark.conf.set(shown, before)
    assert "hour_sin" in above and below and "hour_sin" not in below
    assert table.count() == 40
