"""Input data quality audits: value parsing, unmatched ids and schema discovery."""
