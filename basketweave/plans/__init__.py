"""Predefined jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Most modules have a matching `_sql` module with a reference implementation in plain DuckDB SQL,
written for clarity rather than scale. The tests compare the two.
"""
