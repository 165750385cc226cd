"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the warehouse tables it needs from ``root`` (``<root>/<table>.parquet``),
runs one operator plan and returns the resulting DataFrame without collecting it.
"""
