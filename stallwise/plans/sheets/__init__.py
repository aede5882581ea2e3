"""Parse exported pages of shared sheets into typed values, and convert them back to records."""
