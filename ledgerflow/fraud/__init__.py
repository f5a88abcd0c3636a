"""Fraud signals based on per-account transaction history and links between accounts."""
