"""Data sources and sinks: input tables, CSV files, stored results and scratch space."""
