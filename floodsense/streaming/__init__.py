"""Structured Streaming jobs: the detectors run continuously with checkpointed state."""
