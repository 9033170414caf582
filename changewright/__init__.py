"""Prepare, replay and audit change-data-capture feeds with Spark."""

__version__ = "0.1.0"
