"""Batch jobs that orchestrate operators and overwrite or update stored tables."""
