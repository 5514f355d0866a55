"""Structured Streaming jobs over the vote stream."""
