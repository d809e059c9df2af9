"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``. The ``*_sql`` modules contain reference queries
for the corresponding job modules, which the tests run on DuckDB.
"""
