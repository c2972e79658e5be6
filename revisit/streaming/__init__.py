"""Structured Streaming jobs that process incoming feature files."""
