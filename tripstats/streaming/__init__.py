"""Structured Streaming jobs over the export stream of trip records."""
