"""Rent warehouse, policy evaluation and A/B test analysis on Apache Spark."""

__version__ = "0.1.0"
