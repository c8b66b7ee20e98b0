"""Structured Streaming jobs that keep daily results current as files land.

Every job reads newly arrived files with Spark's file source (which logs the
files of each micro-batch in the checkpoint, so a restart neither repeats nor
skips a file) and writes with partition replacement keyed by the batch id or
by the result key, so a replayed batch rewrites exactly what it wrote before.
"""
