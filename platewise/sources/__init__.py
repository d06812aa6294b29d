"""Readers for stored tables and uploaded spreadsheets."""
