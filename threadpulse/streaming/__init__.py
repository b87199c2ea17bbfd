"""Structured Streaming queries for the consumer and the live tables."""
