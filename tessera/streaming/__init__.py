"""Structured Streaming jobs over daily log files arriving in a landing folder."""
