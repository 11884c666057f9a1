"""Measure the reliability of the news that people share in online communities, on Spark."""

__version__ = "0.1.0"
