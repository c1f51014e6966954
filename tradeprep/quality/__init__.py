"""Data quality reports on source issues and row count changes across the preparation steps."""
