"""Spark jobs that compare a remote-work wellbeing survey with country-level health indicators."""

__version__ = "0.1.0"
