"""Standard jobs that run on a directory of input tables.

Each query takes ``(spark, data_dir)`` and calls the library with the default drive: 100 people per
day from 2021-08-25. Queries that write files use a new directory in the cluster's shared scratch
space. Where a result can be expressed in plain SQL, a constant next to the query holds a row-level
DuckDB reference implementation without the query's optimizations. The tests compare the two.
"""
