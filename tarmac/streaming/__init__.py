"""Structured Streaming jobs over arriving log lines, and the batch upsert."""
