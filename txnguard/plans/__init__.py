"""End-to-end jobs: batch ETL, dataset export, training, scoring and the
monitoring sinks, each a chain of DataFrame transformations ending in a write."""
