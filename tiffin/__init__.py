"""Tiffin: a PySpark warehouse and analytics library for food-delivery orders."""

__version__ = "0.1.0"
