"""Purchasing, sales and supplier analytics as Spark jobs."""

__version__ = "0.1.0"
