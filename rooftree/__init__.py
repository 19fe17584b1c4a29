"""Rooftree: a PySpark warehouse of property listings and mortgage rates, with full history."""

__version__ = "0.1.0"
