"""Readers and writers for Parquet tables, catalog tables, CSV, JSON, workbooks and job outputs."""
