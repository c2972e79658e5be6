"""Model fitting and comparison queries that do not publish any outputs."""
