"""Marketplace analytics on Apache Spark, from raw order exports to dashboard data."""

__version__ = "0.1.0"
