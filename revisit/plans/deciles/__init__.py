"""Audience reports by score decile."""
