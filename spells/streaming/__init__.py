"""Structured Streaming jobs: landing members as they arrive and keeping
daily extremes and episodes current."""
