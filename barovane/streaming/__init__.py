"""Structured Streaming jobs that keep the store and live tables up to date."""
