"""Product catalog and product identity resolution."""
