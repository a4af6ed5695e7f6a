"""Structured Streaming jobs that keep current tables and counts up to date."""
