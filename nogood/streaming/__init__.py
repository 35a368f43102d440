"""Structured Streaming jobs over arriving record versions."""
