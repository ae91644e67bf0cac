"""Structured Streaming forms of the history jobs."""
