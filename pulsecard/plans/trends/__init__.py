"""Trend reports on scores, survey volumes and response rates."""
