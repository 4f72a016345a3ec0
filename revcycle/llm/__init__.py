"""Preparing text for language-model training: cleaning, deduplication, scoring, encoding.

Each module holds one operator over DataFrames and one job `(spark, root)` that
applies it to a whole table `<root>/<table>.parquet`.
"""
