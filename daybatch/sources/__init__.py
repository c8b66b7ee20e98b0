"""Sources and sinks: the raw CSV zone, partitioned Parquet tables and markers."""
