"""Metrics weighted by sales volume."""
