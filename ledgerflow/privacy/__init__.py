"""PII protection and data subject request handling."""
