"""Batch job entry points that read inputs, validate settings and write outputs."""
