"""Named queries: each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that run a job write to a scratch folder and return the output stored there. To persist
a job's output, call the job directly with your own output paths.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL. These statements are the
reference implementations, and the tests validate the queries against them.
"""
