"""Yardmark: fantasy-football feeds, warehouse, streams and reports on Apache Spark."""

__version__ = "0.1.0"
