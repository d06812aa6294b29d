"""Utilities for distributing work evenly under data skew."""
