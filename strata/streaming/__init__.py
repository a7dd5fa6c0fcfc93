"""Structured Streaming loaders and monitors."""
