"""Readers and writers: Parquet tables, export CSV files, reports and JSON exports."""
