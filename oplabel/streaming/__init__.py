"""Structured Streaming jobs over newly arriving audit events."""
