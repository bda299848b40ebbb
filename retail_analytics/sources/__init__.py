"""Readers and writers: Parquet and JDBC tables, catalog text files, JSON."""
