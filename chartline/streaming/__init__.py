"""Structured Streaming jobs over the delivery feed, with exact results however late data arrives."""
