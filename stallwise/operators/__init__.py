"""Generic DataFrame operators, independent of the seller's table schemas."""
