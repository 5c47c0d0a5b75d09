"""Tillhouse: a retail sales warehouse on Spark, from raw point-of-sale exports to report tables."""

__version__ = "0.1.0"
