"""Structured Streaming jobs that keep lake tables up to date as files and lines arrive."""
