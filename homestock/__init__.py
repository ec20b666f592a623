"""Estimate the real value of owner-occupied housing by ZIP code and month with Spark."""

__version__ = "0.1.0"
