"""Structured Streaming jobs over file sources. Each job can be stopped and restarted at any time."""
