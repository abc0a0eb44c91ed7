"""Batch jobs, organized into one package per domain.

Each job takes a SparkSession and the input table directory and returns its result. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file next to a job
contains the equivalent DuckDB query, and the tests compare the two results.
"""
