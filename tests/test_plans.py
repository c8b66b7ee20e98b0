"""Physical plans: pruning, pushdown, partial aggregation, checked broadcast, no Python."""

from daybatch.operators import aggregate, joins
from daybatch.schemas import AGG_SCHEMA
from daybatch.sources import layout, partitions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, path):
    rows = [(f"f{i % 3}", f"2026-06-0{1 + i % 2}", f"e{i}", "c", "1.5", None) for i in range(40)]
    spark.createDataFrame(rows, "file_path string, dt string, event_id string, category string, amount string, channel string").write.parquet(path)
    return spark.read.parquet(path)


def test_one_date_read_prunes_partitions(spark, lake):
    table = layout.staging_table(lake)
    partitions.overwrite_partitions(spark.createDataFrame([("a", 1, 1.0, "d1"), ("b", 1, 1.0, "d2")], AGG_SCHEMA), table)
    plan = _plan(partitions.read_partition(spark, table, "d1"))
    assert "PartitionFilters: [isnotnull(run_date" in plan and "d1" in plan


def test_daily_aggregate_pushes_the_date_and_stays_in_the_jvm(spark, lake):
    df = aggregate.daily_aggregate(_raw(spark, f"{lake}/rows"), "2026-06-01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-06-01)]" in plan
    assert "ReadSchema: struct<dt:string,event_id:string,category:string,amount:string>" in plan
    assert "partial_min" in plan and "partial_count" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_broadcast_follows_its_size_in_bytes(spark, lake):
    rows = _raw(spark, f"{lake}/rows")
    dim = spark.createDataFrame([(f"f{i}", f"h{i}") for i in range(3)], "file_path string, header string")
    dim.write.parquet(f"{lake}/dim")
    dim = spark.read.parquet(f"{lake}/dim")
    assert "BroadcastHashJoin" in _plan(joins.join_dimension(rows, dim, ["file_path"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = joins.join_dimension(rows, dim, ["file_path"])
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert shuffled.count() == 40
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_plan_aggregates_twice_on_the_map_side(spark, lake):
    plan = _plan(aggregate.daily_aggregate(_raw(spark, f"{lake}/rows"), "2026-06-01", salt=16))
    # bucket stage: partial count and sum; category stage: partial sums of both partials
    assert plan.count("partial_count") == 1 and plan.count("partial_sum") == 3
    assert "xxhash64" in plan
