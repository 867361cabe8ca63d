"""Sources and sinks: input tables, topics, JSON files and result tables."""
