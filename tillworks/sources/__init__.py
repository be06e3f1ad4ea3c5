"""I/O for Parquet and CSV tables, incremental batch tables and shared scratch space."""
