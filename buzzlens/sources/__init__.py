"""Readers and writers: Parquet tables, CSV in the harvest's dialect, raw harvest drops."""
