"""Readers and writers: Parquet tables, web pages, landing files, CSV, JDBC and versioned tables."""
