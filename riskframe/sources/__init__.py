"""Schema definitions and I/O for tables, raw exports and intermediate results."""
