"""Data quality checks on report inputs: referential integrity, consistency and count reconciliation."""
