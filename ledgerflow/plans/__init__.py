"""Batch jobs that ingest source data and build and maintain the star schema."""
