"""Read-only operational reports, available as DataFrames or by name from SQL."""
