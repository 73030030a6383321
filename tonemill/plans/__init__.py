"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, tables)``, where ``tables`` is the directory containing
``<name>.parquet``, and returns a DataFrame. Jobs that write data use their ``folder`` argument,
which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<module>_sql`` holds the DuckDB reference queries used to test ``<module>``.
"""
