"""Structured Streaming loaders and running aggregates over landing files."""
