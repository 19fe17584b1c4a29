"""Readers and writers for landing files, the table store, CSV archives and SQL databases."""
