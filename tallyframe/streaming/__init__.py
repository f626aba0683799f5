"""Structured Streaming jobs over order messages and text lines."""
