"""Data sources and sinks: datasets, tables, topics, databases and HTTP providers."""
