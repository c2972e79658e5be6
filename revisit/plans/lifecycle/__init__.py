"""Model retraining, publishing and rollback."""
