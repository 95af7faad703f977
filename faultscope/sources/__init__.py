"""Readers for Parquet tables, streams, the scheduler database and raw log folders."""
