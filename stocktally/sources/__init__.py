"""I/O for source tables, Parquet warehouses, CSV exports and shared scratch storage."""
