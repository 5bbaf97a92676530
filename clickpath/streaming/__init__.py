"""Structured Streaming jobs over the event and purchase tables."""
