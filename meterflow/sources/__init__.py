"""Data sources and sinks: the landing folder, wide CSV and stored tables."""
