"""Validation of fraud scores and IP addresses in events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

HIGH_RISK_SCORE = 0.8


def valid_score(score: Column) -> Column:
    """Return the score if it is in [0, 1]. Sentinel values such as -1, percentages and NaN become null."""
    return when(score.between(0, 1), score)


def is_high_risk(score: Column, threshold: float = HIGH_RISK_SCORE) -> Column:
    """Check whether a score is valid and at least ``threshold``."""
    return score.between(threshold, 1)


def is_ip_address(text: Column) -> Column:
    """Check whether a string could be an IPv4 or IPv6 address rather than a placeholder such as ``unknown``."""
    return text.contains(".") | text.contains(":")
