"""Storage layer: Parquet tables, upserts and table maintenance."""
