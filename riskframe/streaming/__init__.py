"""Structured Streaming versions of the survey jobs."""
