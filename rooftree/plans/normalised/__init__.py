"""The normalised form of the warehouse: narrow tables linked by surrogate keys."""
