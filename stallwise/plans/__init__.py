"""Seller data jobs, organized into one package per domain.

Each package's ``queries`` module holds the predefined queries: functions that take a SparkSession
and a data directory and run a job with its default settings. Each query has a plain SQL equivalent
in a ``.sql`` file of the same name, and the tests compare the two results.
"""
