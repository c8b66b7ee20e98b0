"""DataFrame-to-DataFrame operators: dedup, aggregation, quality, skew, logs."""
