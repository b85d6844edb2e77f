"""Named queries. Each takes a Spark session and the folder containing the tables.

The folder is a warehouse or a flat Parquet export and is treated as read-only: queries that write
data use a sandbox warehouse initialized from it. Each module has a ``*_sql`` counterpart with
equivalent DuckDB SQL, which the tests use to compute expected results.
"""
