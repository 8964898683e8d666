"""Structured Streaming jobs over the live reading feed."""
