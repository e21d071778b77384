"""Structured Streaming jobs that keep activity counts current."""
