"""Parsing Spark event-log lines (JSON with field names containing spaces)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fields the skew, failure and run reports use. Lines that do not parse
# as a JSON object land in ``_corrupt`` and are ignored.
EVENT_SCHEMA = (
    "`Event` string, `App Name` string, `App ID` string, `Timestamp` bigint, "
    "`Executor ID` string, `Stage ID` bigint, `Stage Attempt ID` bigint, "
    "`Stage Info` struct<`Stage ID`: bigint, `Stage Attempt ID`: bigint>, "
    "`Task End Reason` struct<`Reason`: string>, "
    "`Task Info` struct<`Task ID`: bigint, `Attempt`: bigint, `Launch Time`: bigint, "
    "`Finish Time`: bigint, `Executor ID`: string>, "
    "`Task Metrics` struct<`Shuffle Read Metrics`: struct<`Remote Bytes Read`: bigint, `Local Bytes Read`: bigint>>, "
    "`_corrupt` string"
)


def parse_event(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.from_json(c, EVENT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})


def app_id_from_path(path: str | Column = "log_path") -> Column:
    """The application id: the part of the log path between 'eventlog_v2_' and the next '/'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"eventlog_v2_([^/]*)", 1)
