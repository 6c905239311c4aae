"""Readers and writers: Parquet tables, JDBC key-range scans, snapshot runs, catalog tables."""
