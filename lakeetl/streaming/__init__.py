"""Structured Streaming jobs over landing folders and notification feeds."""
