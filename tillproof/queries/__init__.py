"""Predefined queries that take a SparkSession and an input directory and return a DataFrame.

Queries that persist output write under ``out_dir``, or to a new scratch directory if it is omitted.
Each query module has a ``_sql`` counterpart with equivalent DuckDB SQL for the tests.
"""
