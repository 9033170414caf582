"""Sinks for write-once output directories and incrementally updated tables."""
