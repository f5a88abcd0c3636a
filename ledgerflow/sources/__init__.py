"""Readers and writers for Parquet, CSV, JSON documents, relational databases and the catalog."""
