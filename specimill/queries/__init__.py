"""Reports and sandboxed job runs over a directory containing the standard tables.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run
a job execute it in full, but redirect all writes, including store and index updates, to the scratch
directory and read their results back from there. The data directory is never modified.

``sql`` contains equivalent DuckDB SQL for many of these queries; the tests compare the results.
"""
