"""Aggregations and comparisons across menus, venues and time."""
