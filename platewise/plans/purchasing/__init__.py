"""Ingredient purchase prices and price trends."""
