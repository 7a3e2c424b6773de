"""Structured Streaming forms of the metric jobs."""
