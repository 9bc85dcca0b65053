"""Spark jobs for pharmaceutical claims, prescription sales and their data feeds."""

__version__ = "0.1.0"
