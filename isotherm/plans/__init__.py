"""Predefined queries: functions that take a SparkSession and data directory and return a DataFrame.

The data directory holds the Parquet tables described in the README and is never modified. Queries
write to a scratch directory under ``spark.checkpoint.dir``. To keep that output, call the
underlying job or service with your own output path.
"""
