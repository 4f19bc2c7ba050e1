"""Sketches and trained models for message traffic and records."""
