"""Structured Streaming jobs over the poll responses and the arrival history."""
