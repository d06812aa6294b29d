"""Tests for the platewise package."""
