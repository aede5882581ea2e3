"""Readers for seller tables, incoming files and fetched JSON responses."""
