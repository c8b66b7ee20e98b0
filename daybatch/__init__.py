"""daybatch: rerunnable daily batch analytics on Spark.

The library lands and reads date-sliced event data under a fixed schema,
removes duplicates by business key, computes grouped counts and sums (with
optional salting of hot keys), gates the result on quality, and publishes it as
date-partitioned Parquet that readers trust only once a completion marker is
present. Every operator is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst plans, prunes and parallelises the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
