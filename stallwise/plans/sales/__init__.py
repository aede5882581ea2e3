"""Sales totals and sales velocity per product."""
