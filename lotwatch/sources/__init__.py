"""Readers and writers for Parquet tables, CSV files, workbooks and the history database."""
