"""Readers and writers for input tables, feeds, stores, archives and databases."""
