"""Structured Streaming jobs over harvest files as they land."""
