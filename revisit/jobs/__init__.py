"""Batch jobs that update stored tables and models. Each is safe to rerun after an interruption."""
