"""Listening-history analytics on Spark: load plays, maintain a song catalogue, publish reports."""

__version__ = "0.1.0"
