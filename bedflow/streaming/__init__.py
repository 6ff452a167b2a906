"""Structured Streaming jobs over the report table read as a stream."""
