"""Batch jobs that load, repair or rewrite stored tables."""
