"""Data quality checks that report issues without modifying the data."""
