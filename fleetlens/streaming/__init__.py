"""Structured Streaming versions of the periodic fleet jobs."""
