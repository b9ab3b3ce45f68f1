"""txnguard: card-payment risk analytics on Spark.

Validate, clean and profile card transactions; derive amount, time, location
and per-card history features; train and evaluate classifiers and anomaly
detectors with MLlib; score in batch and with Structured Streaming; and report
on risk, drift and data quality over the prediction log.

Every job is a chain of DataFrame transformations so Catalyst can push
filters and projections into the parquet scans and Spark can partition the
work; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
