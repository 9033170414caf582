"""Readers for landed files: raw lines, sidecar metadata and parsed records."""
