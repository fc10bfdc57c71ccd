"""Spark jobs behind neighborhood map pages: businesses, homes for sale and videos."""

__version__ = "0.1.0"
