"""Data sources and sinks: tables, CSV files, data layers and scratch storage."""
