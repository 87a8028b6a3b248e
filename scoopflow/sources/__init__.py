"""Data sources and sinks: raw files, CSV tables, the store and databases."""
