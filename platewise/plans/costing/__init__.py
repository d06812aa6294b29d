"""Queries for the full dish analysis and its intermediate steps."""
