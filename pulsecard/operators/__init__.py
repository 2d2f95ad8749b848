"""Reusable DataFrame transformations shared across reports."""
