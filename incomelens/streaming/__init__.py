"""Structured Streaming jobs over arriving survey messages."""
