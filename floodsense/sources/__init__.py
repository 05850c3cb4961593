"""Inputs: log-line tables and files, topic records, detector settings."""
