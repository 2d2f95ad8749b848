"""Dashboard reports exposed as table functions for SQL-only users and tools."""
