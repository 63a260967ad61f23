"""Structured Streaming jobs over the page stream."""
