"""Structured Streaming jobs over directories of incoming Parquet files.

Each job starts a query and returns it. The checkpoint is stored next to the job's tables in the target directory,
so restarting with the same target neither loses nor duplicates rows.
"""
