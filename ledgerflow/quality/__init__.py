"""Data quality jobs that validate database-style constraints across whole tables."""
