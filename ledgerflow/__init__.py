"""PySpark batch and streaming jobs for bank transaction data."""

__version__ = "0.1.0"
