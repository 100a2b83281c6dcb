"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Unless documented
otherwise, jobs use only finite-valued ratings and do not deduplicate rows.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module, written
for clarity rather than scale. The tests compare job output against these queries.
"""
