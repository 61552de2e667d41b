"""Runnable jobs.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw Parquet tables, and returns
a DataFrame. Jobs that write tables also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
