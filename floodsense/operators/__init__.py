"""Counting, detection and reporting operators over parsed events."""
