"""Structured Streaming jobs over customer records as they are delivered."""
