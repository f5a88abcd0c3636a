"""Star schema, account and customer reports."""
