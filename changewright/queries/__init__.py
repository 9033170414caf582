"""Queries that apply the jobs and operators to the feeds of a claims warehouse.

Each query takes a SparkSession and the directory containing the warehouse tables (see
`warehouse`), and returns a DataFrame. Queries that write output do so under the session's shared
directory and return the written data. Each `X_sql` module defines the expected results of module
`X` in DuckDB SQL, which the tests use as a reference.
"""
