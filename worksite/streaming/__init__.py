"""Structured Streaming jobs over the absence and outage report feeds."""
