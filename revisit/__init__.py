"""Predict which email subscribers will return within a week, and rank them for email targeting."""
