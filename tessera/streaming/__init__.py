"""Structured Streaming jobs: running aggregates that resume from a checkpoint."""
