"""Tamiz prepares, profiles, models and clusters clinical screening records on Spark."""

__version__ = "0.1.0"
