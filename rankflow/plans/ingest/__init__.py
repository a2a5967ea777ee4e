"""Jobs that ingest raw CSV files."""
