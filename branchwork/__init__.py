"""Hierarchy analytics for multi-level sales networks on Apache Spark."""

__version__ = "0.2.0"
