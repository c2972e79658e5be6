"""Data quality and drift reports."""
