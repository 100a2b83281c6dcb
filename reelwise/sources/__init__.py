"""Data sources and sinks: input tables, raw exports and persisted results."""
