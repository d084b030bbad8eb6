"""Structured Streaming jobs over the rating revision feed."""
