"""I/O for CSV files, Parquet tables, saved tables and the provider's web service."""
