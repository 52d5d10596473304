"""Jobs and reports, with one package per domain.

In each package, the modules define jobs as functions of DataFrames and stores, `queries` runs them
on the tables in a data directory, and `duckdb_sql` provides equivalent reference SQL for the tests.
"""
