"""Readers and writers: parquet tables, the keyed message topic, landed files, JDBC."""
