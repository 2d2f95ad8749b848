"""Readers and writers for input tables, published tables, text files and databases."""
