"""Readers and writers: input tables, landed files, Parquet lakes, CSV, catalog tables."""
