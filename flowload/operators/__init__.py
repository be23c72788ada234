"""Extraction, mapping, loading, change apply, steps and run-log analytics."""
