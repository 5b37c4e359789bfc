"""Structured Streaming versions of the load, the summaries and the profiles."""
