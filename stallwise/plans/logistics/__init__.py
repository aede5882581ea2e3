"""Delivery costs: booked fees, tariffs and delivery times."""
