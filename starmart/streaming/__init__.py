"""Structured Streaming jobs over delivered batch files."""
