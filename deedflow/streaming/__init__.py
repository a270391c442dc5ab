"""Structured Streaming versions of the capture and load jobs."""
