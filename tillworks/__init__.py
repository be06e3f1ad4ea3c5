"""Retail analytics on Apache Spark: test data, audited cleaning, dashboards and campaign planning."""

__version__ = "0.1.0"
