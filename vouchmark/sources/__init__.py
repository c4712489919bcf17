"""Data I/O: schema definitions, Parquet tables, CSV exports and stored tables."""
