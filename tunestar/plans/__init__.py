"""Builders for the star schema, lookup tables, reports and end-to-end jobs."""
