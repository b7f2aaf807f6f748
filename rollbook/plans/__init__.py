"""Joins and aggregations over the academic tables, shared by multiple jobs."""
