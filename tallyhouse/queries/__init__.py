"""Self-contained queries that take a SparkSession and a source directory and return a DataFrame.

A query that needs stored state first builds it from the sources in a scratch warehouse, then runs
the same plan as production and reads the result back. All periods are parameters, with defaults
that match the sample data.

Most queries have a `.sql` file of the same name with a reference implementation in plain DuckDB
SQL; the tests compare the two results.
"""
