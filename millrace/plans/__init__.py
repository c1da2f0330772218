"""Predefined jobs that run on a data directory of recorded topics and tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write accept an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Streaming jobs process all available
messages and return their output table; when rerun with the same ``output_dir``, they resume from
their checkpoint. On a rerun, load jobs ingest only new rows, and rebuild jobs overwrite their table
if the input has changed. Jobs that write a plain table fail if it already exists.
"""
