"""Outputs: per-tick suspect folders and event tables."""
