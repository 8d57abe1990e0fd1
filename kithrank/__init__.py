"""Spark jobs for contact recommendations and interaction analytics over tweets."""

__version__ = "0.1.0"
