"""Structured Streaming jobs over delivered catalogue rows."""
