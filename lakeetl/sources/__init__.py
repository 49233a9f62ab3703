"""Readers for delimited text, CSV, JSON documents, Parquet, catalog tables and file listings."""
