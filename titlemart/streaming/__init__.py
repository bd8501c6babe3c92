"""Structured Streaming jobs over the daily ratings feed."""
