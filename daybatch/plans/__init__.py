"""Jobs: operators wired to their inputs and outputs.

``reports`` reads a folder of tables (``<name>.parquet``) and returns report
DataFrames; ``daily`` and ``ranges`` run the lake-writing jobs (staging,
gate, publication, backfill) against a lake root.
"""
