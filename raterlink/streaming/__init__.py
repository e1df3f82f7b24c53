"""Structured Streaming jobs over the ratings table and the change feed."""
