"""Readers for stored tables, CSV files and records, and the indicator service's JSON."""
