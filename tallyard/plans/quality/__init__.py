"""Data quality checks and preparation of raw tables for downstream metrics."""
