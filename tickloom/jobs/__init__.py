"""Batch jobs that run operators and write their results."""
