"""Data quality checks on staging and the warehouse, and previews of what a load would change."""
