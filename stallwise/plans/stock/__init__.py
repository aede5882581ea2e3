"""Stock levels, days of cover, and purchase and transfer planning."""
