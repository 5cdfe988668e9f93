"""Data sources and sinks: Parquet extracts, CSV files, versioned tables and scratch storage."""
