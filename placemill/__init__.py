"""Spark jobs that build a business directory from stored map pages and service responses."""

__version__ = "0.1.0"
