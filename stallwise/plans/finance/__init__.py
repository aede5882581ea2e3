"""Profit per product and day, and the daily close that publishes all reports."""
