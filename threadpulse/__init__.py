"""Sentiment and word analytics over streams of forum comments, on Spark."""

__version__ = "0.1.0"
