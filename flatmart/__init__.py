"""Flat resale analytics on Spark: load, clean, geocode, aggregate, test and model transactions."""

__version__ = "0.1.0"
