"""Data sources and sinks: CSV exports, topics, SQL databases and stored tables."""
