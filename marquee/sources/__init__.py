"""Readers and writers: Parquet tables, CSV text held in a table, CSV folders, digit examples."""
