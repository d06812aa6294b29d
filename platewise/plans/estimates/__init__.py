"""Sketch-based approximations and machine learning models."""
