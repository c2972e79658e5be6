"""Performance reports for the saved models."""
