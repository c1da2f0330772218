"""Output sinks: Parquet tables with idempotent writes, and bulk endpoints."""
