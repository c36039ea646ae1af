"""Readers and writers for Parquet tables, text file directories, CSV dumps and databases."""
