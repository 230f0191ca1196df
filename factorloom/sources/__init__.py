"""Readers and writers for incoming CSV files, Parquet copies, result logs and incremental tables."""
