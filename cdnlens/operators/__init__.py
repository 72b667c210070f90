"""DataFrame → DataFrame operators for log lines, access records and tables."""
