"""Structured Streaming jobs over the incoming tweet feed."""
