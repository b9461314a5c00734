"""Shared-mobility analytics on Spark: from raw feeds to a data lake, a star schema and reports."""

__version__ = "0.1.0"
