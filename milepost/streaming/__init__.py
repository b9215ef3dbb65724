"""Jobs that incrementally update stored tables as data arrives, and resume without data loss or duplicates.

A `start_*` function takes any streaming DataFrame and returns the running query. A `merge_*` or `upsert_*`
function applies one batch of static DataFrames. The named queries, `query(spark, data_dir)`, run backfills: they
replay a data folder's stored rows through the same jobs in several batches and return the resulting table.
Calling one again with the same `output` folder resumes from its saved progress.
"""
