"""Named queries: functions that take a Spark session and a directory of landed tables and return a DataFrame.

Queries that run a job write to a new directory under `spark.checkpoint.dir`. Where a query can be expressed in
SQL, an accompanying `NAME_SQL` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
