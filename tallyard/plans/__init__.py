"""End-to-end jobs. Each takes a SparkSession and the raw data directory, and returns its result.

Each job's ``<name>.sql`` file holds an equivalent DuckDB query; the tests compare the two results.
"""
