"""Tapehouse: an insert-only market-data warehouse and its analytics, on PySpark."""

__version__ = "0.1.0"
