"""Structured Streaming jobs over the monitor message log."""
