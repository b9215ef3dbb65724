"""Batch jobs and reports.

Each module contains DataFrame transformations and named queries that run them on a data directory:
`query(spark, data_dir)`. Queries that also write tables take an `output` directory.
Each `<name>_sql` module reimplements the queries of `<name>` in DuckDB SQL as an independent check.
"""
