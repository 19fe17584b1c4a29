"""Warehouse jobs and reports, with one package per subject area.

In each package, `queries.py` defines functions that take `(spark, data_dir)` and run a job or report
on a directory of Parquet tables, writing only to a scratch store. `duckdb_sql.py` holds the equivalent
reference SQL, and the tests compare the two results.
"""
