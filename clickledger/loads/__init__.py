"""Idempotent batch jobs that update stored tables."""
