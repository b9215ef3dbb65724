"""Read CSV folders and Parquet tables, and write results idempotently."""
