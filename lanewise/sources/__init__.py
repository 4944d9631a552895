"""Delivery data sources: Parquet tables, the feed, raw feed pages, CSV exports and databases."""
