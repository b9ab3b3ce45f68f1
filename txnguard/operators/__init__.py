"""DataFrame-to-DataFrame operators: cleaning, features, reports, quality,
evaluation, monitoring, training and scoring."""
