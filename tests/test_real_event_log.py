"""The task reports read an event log written by a real Spark application."""

import subprocess
import sys
import textwrap

from daybatch.operators import tasklog
from daybatch.sources.eventlog import read_log_lines

APP = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2]").appName("daily-agg-salt1-2026-06-01")
             .config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", sys.argv[1]).config("spark.sql.shuffle.partitions", "4")
             .getOrCreate())
    spark.range(0, 100000, numPartitions=4).groupBy((F.col("id") % 7).alias("k")).count().collect()
    spark.stop()
    """
)


def test_skew_report_of_a_real_log(spark, tmp_path):
    logs = tmp_path / "spark-events"
    logs.mkdir()
    subprocess.run([sys.executable, "-c", APP, str(logs)], check=True, timeout=300, capture_output=True)
    lines = read_log_lines(spark, str(logs))
    skew = tasklog.task_skew_report(lines).collect()
    assert skew and all(r.tasks > 0 and r.max_ms >= r.median_ms for r in skew)
    assert sum(r.tasks for r in skew) >= 5  # four map tasks and at least one reduce task
    (app,) = tasklog.app_run_summary(lines).collect()
    assert (app.app_name, app.salt, app.run_date, app.complete) == ("daily-agg-salt1-2026-06-01", 1, "2026-06-01", True)
