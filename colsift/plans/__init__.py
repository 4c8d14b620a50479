"""End-to-end jobs over a data folder holding the panel and its side tables.

Each public job takes ``(spark, data_dir)`` plus keyword parameters with
defaults, and returns a DataFrame.  ``data_dir`` holds one parquet file per
table: ``<data_dir>/<table>.parquet``.
"""
