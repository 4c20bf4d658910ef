"""Streaming and batch analytics for a weather-station feed, on PySpark."""

__version__ = "0.1.0"
