"""Renewal-date campaigns for subscription billing, as PySpark jobs."""

__version__ = "0.1.0"
