"""Incrementally maintained tables."""
