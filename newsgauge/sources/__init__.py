"""Data sources and sinks: input tables, topics and persisted tables."""
