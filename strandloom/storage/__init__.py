"""Shared scratch storage and Parquet tables with atomic commits."""
