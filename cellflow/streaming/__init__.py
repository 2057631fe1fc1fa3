"""Structured Streaming jobs over folders that receive files."""
