"""Data sources and sinks: input tables, the message bus and keyed tables."""
