"""Exports to downstream systems: CSV archives, a SQL database and documents for the website."""
