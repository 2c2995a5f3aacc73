"""Structured Streaming jobs. Each can be safely stopped and restarted at any time."""
