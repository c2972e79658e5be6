"""Scores and deciles."""
