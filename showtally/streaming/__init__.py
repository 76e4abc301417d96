"""Structured Streaming jobs that update stored tables as log events and pushes arrive."""
