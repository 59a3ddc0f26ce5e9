"""Structured Streaming jobs over raw log files arriving in a landing folder."""
