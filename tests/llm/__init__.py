"""Tests for the operators that preprocess training text. All texts, chat turns and personal data are synthetic."""
