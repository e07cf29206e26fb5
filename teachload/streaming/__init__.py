"""Structured Streaming jobs that keep the current tables and loads up to date."""
