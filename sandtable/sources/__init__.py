"""Data sources and sinks: input tables, landed files and stored results."""
