"""Structured Streaming jobs over landed feed documents."""
