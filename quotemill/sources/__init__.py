"""Readers and writers for file systems, tables, the market API and databases."""
