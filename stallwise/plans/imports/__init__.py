"""Load order and accrual exports into tables without duplicating rows."""
