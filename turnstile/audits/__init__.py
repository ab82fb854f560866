"""Read-only data quality checks that report rows violating a rule."""
