"""Ingest raw JSON pages from the rental and for-sale feeds into staging and history tables."""
