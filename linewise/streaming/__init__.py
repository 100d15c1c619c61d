"""Structured Streaming jobs with exactly-once state kept per micro-batch."""
