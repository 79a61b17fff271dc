"""Data sources and sinks: input tables, output tables, topics and their wire format."""
