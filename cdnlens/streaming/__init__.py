"""Structured Streaming jobs over shipped log lines."""
