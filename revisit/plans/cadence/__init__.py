"""Email cadence queries."""
