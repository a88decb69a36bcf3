"""Tamiz: inventory and data-quality audit of a legacy database before its migration, on Spark."""

__version__ = "0.1.0"
