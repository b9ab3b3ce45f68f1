"""Schemas, column lists and the fixed values the project's rules use."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("record_index", T.LongType()),
    T.StructField("trans_date_trans_time", T.TimestampType()),
    T.StructField("cc_num", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("merch_zipcode", T.StringType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Fields of one transaction record as sent by clients and in the message
# stream (the stored table without its index, business key, epoch and label).
RECORD_SCHEMA = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("merch_zipcode", T.StringType()),
    T.StructField("trans_date_trans_time", T.TimestampType()),
])

# Columns a transaction table must have before the batch job runs.
REQUIRED_COLUMNS = ["trans_date_trans_time", "cc_num", "merchant", "category", "amt",
                    "first", "last", "gender", "lat", "long", "city_pop", "is_fraud"]

# Request fields that must be present for a record to be scored, in the order
# used to name the first missing one.
REQUEST_FIELDS = ["cc_num", "merchant", "category", "amt", "first", "last", "gender",
                  "street", "city", "state", "zip", "lat", "long", "city_pop", "job",
                  "dob", "merch_lat", "merch_long", "merch_zipcode"]

# Spending-category risk values used by the rule features (lower-case keys).
CATEGORY_RISK = {"grocery_pos": 1, "grocery_net": 1, "gas_transport": 2,
                 "misc_net": 3, "misc_pos": 3, "entertainment": 4}

# States treated as high risk by the rule features.
HIGH_RISK_STATES = ["CA", "FL", "TX", "NY"]

# Distance buckets in km, right-closed: (upper edge, label); the first bucket
# also holds 0 and the last has no upper edge.
DISTANCE_BUCKETS = [(10.0, "very_close"), (50.0, "close"), (200.0, "medium"),
                    (1000.0, "far"), (None, "very_far")]
# The notebook feature set uses one bucket fewer.
DISTANCE_BUCKETS_NOTEBOOK = [(10.0, "very_close"), (50.0, "close"), (200.0, "far"),
                             (None, "very_far")]

# Age bands in years, right-closed, lower edge 0 exclusive.
AGE_BUCKETS = [(25.0, "young"), (35.0, "young_adult"), (50.0, "middle_aged"),
               (65.0, "senior"), (None, "elderly")]
AGE_BUCKETS_NOTEBOOK = [(25.0, "young"), (40.0, "adult"), (60.0, "middle_aged"),
                        (None, "senior")]
# Age groups of the demographic report: right-closed edges 0, 25, 35, 50, 65, 100.
AGE_GROUPS = [(0.0, 25.0, "18-25"), (25.0, 35.0, "26-35"), (35.0, 50.0, "36-50"),
              (50.0, 65.0, "51-65"), (65.0, 100.0, "65+")]

# Inputs of the published model, in the order the model expects them.
ENHANCED_FEATURES = ["merchant", "category", "amt", "gender", "lat", "long",
                     "transaction_time", "transaction_std", "transaction_avg",
                     "age", "day", "month", "hour"]

# Inputs of the original model.
ORIGINAL_FEATURES = ["amt", "amt_log", "city_pop_log", "customer_merchant_distance",
                     "hour", "day_of_week", "is_weekend", "is_night", "customer_age",
                     "gender_encoded", "category_encoded", "state_encoded"]

# Continuous inputs of the original model that are scaled.
SCALED_FEATURES = ["amt", "amt_log", "city_pop_log", "customer_merchant_distance",
                   "hour", "day_of_week", "customer_age"]

# Columns the data-quality rules check: (column, low, high), bounds inclusive.
BUSINESS_RULES = [("amt", 0.01, 10000.0), ("lat", -90.0, 90.0), ("long", -180.0, 180.0),
                  ("city_pop", 1.0, 50_000_000.0)]
CC_NUM_LENGTH = (13, 19)

# Risk level bands of a fraud probability p: LOW < 0.3 <= MEDIUM < 0.7 <= HIGH.
RISK_BANDS = (0.3, 0.7)
DECISION_THRESHOLD = 0.5

# Minimum metrics a deployed model must reach.
VALIDATION_THRESHOLDS = [("accuracy", 0.85), ("precision", 0.80), ("recall", 0.75),
                         ("f1_score", 0.77), ("roc_auc", 0.85)]
