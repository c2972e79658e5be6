"""Streaming jobs, run until all available data is processed."""
