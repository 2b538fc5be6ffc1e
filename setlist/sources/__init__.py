"""Readers and writers: Parquet tables, CSV, JSON, JDBC, catalog tables, lookups."""
