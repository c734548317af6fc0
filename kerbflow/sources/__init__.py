"""Data sources and sinks: topics, trace files, input tables and stored results."""
