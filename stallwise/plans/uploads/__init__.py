"""Ingestion of user uploads: delimited files of any dialect, and workbooks."""
