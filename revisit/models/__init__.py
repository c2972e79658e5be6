"""Propensity model training, comparison and scoring."""
