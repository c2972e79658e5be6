"""Read-only reports on the audience, the scores, the models and the feature data."""
