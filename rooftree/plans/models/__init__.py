"""Statistical models fitted to the listing history."""
