"""Timing of the daily aggregate at several salts, with the balance of its buckets."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from daybatch.operators import aggregate, skew
from daybatch.operators.dedup import dedup_by_key


def salt_timing(spark: SparkSession, workload: DataFrame, run_date: str, salts=(1, 16)) -> DataFrame:
    """Run the daily aggregate of ``workload`` (raw rows of one date) once per salt.

    Each run is executed to completion with the no-op sink, so the timing
    covers scan, dedup, salted grouping and both shuffles but no output
    files. Returns per salt: rows, seconds, and the bucket balance the salt
    gives (buckets, largest and median bucket, their ratio).
    """
    rows = workload.count()
    kept = dedup_by_key(workload.select("event_id", "category", "amount"), ["event_id"])
    balance = {r.salt: r for r in skew.salting_report(kept, salts).collect()}
    out = []
    for s in salts:
        start = time.perf_counter()
        aggregate.daily_aggregate(workload, run_date, s).write.format("noop").mode("overwrite").save()
        seconds = time.perf_counter() - start
        b = balance[s]
        out.append((int(s), rows, seconds, b.buckets, b.max_bucket, b.median_bucket, b.ratio, spark.sparkContext.defaultParallelism))
    schema = (
        "salt int, rows bigint, seconds double, buckets bigint, max_bucket bigint, median_bucket double, "
        "ratio double, cores int"
    )
    return spark.createDataFrame(out, schema)
