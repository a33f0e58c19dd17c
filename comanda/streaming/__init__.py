"""Structured Streaming jobs over the order extract and the status feed."""
