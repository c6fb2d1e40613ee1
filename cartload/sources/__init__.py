"""Source readers for Parquet exports and CSV deliveries, both with explicit schemas."""
