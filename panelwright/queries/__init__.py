"""Every job and table, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the source tables as ``<name>.parquet`` and is never modified. A query that runs a job does so
on a new branch of those tables in the session's shared directory, and returns the job's output.

Each query that can be expressed in SQL has a simple reference implementation in a file next to it.
The tests run those on DuckDB and compare the results; see :mod:`panelwright.queries.definitions`.
"""
