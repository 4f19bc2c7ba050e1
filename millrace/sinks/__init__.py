"""Sinks that support atomic multi-table commits."""
