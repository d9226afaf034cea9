"""Data sources and sinks: input tables, CSV exports, JSON and stored results."""
