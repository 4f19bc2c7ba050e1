"""Structured Streaming jobs that apply every message to a store exactly once."""
