"""Named analyses over a folder of extract tables.

Each function takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs from ``data_dir`` and returns a lazy DataFrame.  Where a
result can be stated in plain SQL, the module keeps that SQL beside the
function as an upper-case constant; it runs on DuckDB over the same tables
(registered as views under their table names) and serves as an independent
check of the Spark plan.
"""
