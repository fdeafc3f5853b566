"""Structured Streaming jobs over arriving statement lines."""
