"""Barovane: ingest, store and analyse weather-sensor readings with Spark."""

__version__ = "0.1.0"
