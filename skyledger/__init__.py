"""Skyledger: a layered weather warehouse on Spark, from polled JSON to dashboard marts."""

__version__ = "0.1.0"
