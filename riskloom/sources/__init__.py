"""Readers and writers for Parquet tables, CSV files and shared scratch space."""
