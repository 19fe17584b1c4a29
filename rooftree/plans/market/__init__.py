"""Rental market reports built from the warehouse tables."""
