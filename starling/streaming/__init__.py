"""Structured Streaming jobs over posts, export files and landing files."""
