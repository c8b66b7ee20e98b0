"""Schemas shared by the raw zone, the daily aggregate and the listings."""

from pyspark.sql import types as T

# Columns of a raw CSV slice, in header order. Values are read as text; the
# amount is typed afterwards by ``functions.values.amount_value`` so that one
# parsing rule applies everywhere.
RAW_COLUMNS = ("event_id", "category", "amount")
RAW_HEADER = ",".join(RAW_COLUMNS)
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
# The same fields with the zone's partition column, the logical date as text.
RAW_ZONE_SCHEMA = T.StructType(RAW_TEXT_SCHEMA.fields + [T.StructField("dt", T.StringType(), True)])

# The daily aggregate stored in staging and curated, partitioned by run_date.
AGG_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), True),
        T.StructField("cnt", T.LongType(), True),
        T.StructField("total", T.DoubleType(), True),
        T.StructField("run_date", T.StringType(), True),
    ]
)

# A listing of raw objects: one row per object under raw/events/dt=*/.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("dt", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("header", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("generation", T.LongType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)

# A listing of completion markers of a partitioned table.
MARKER_SCHEMA = T.StructType(
    [
        T.StructField("marker_path", T.StringType(), False),
        T.StructField("run_date", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("generation", T.LongType(), True),
        T.StructField("written_at", T.TimestampNTZType(), False),
    ]
)
