"""Predefined queries over the tables in a data directory.

Every public function takes `(spark, data_dir)` and returns a DataFrame with a flat schema. Queries
that run a job write its tables and checkpoint to a new workspace in the shared directory, then read
the result back. Where a query can be expressed in SQL, `sql/<name>.sql` holds the DuckDB
equivalent; the tests compare the two.
"""
