"""Data sources: the plants' Parquet tables and folders of raw workbooks."""
