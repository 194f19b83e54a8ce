"""DataFrame-in, DataFrame-out operators over price records and series."""
