"""Email audience and eligibility queries."""
