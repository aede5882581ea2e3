"""Spark jobs for a marketplace seller: imports, sales velocity, stock plans, costs and pivots."""

__version__ = "0.1.0"
