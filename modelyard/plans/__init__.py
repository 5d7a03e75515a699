"""Batch jobs and reports, grouped by domain.

Each job is a function that takes a SparkSession and the input data directory and returns a DataFrame.
Jobs that write output also take an ``output_dir``. A ``.sql`` file next to a job contains the equivalent
DuckDB query, and the tests compare the two results.
"""
