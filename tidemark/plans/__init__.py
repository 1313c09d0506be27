"""Reports, extracts, audits, models and pipelines built from the operators.

Each module offers DataFrame-level functions (inputs in, result out) and ``run_*``
functions of ``(spark, tables_dir)`` that read the tables stored as
``<tables_dir>/<name>.parquet`` and return the result. Modules that state a result
as SQL carry it as ``*_SQL`` constants, written for DuckDB over views named like the
tables; the tests compare the Spark result with them.
"""
