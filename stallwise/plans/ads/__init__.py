"""Advertising report ingestion and aggregation by day and product."""
