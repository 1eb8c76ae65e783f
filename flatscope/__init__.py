"""Flat resale analytics on Spark: ingestion, amenity proximity, price reports and price models."""

__version__ = "0.1.0"
