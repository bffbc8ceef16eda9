"""Readers and writers: landed tables, raw CSV statements and Parquet snapshots."""
