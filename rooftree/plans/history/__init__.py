"""Reading, repairing and rebuilding the SCD Type 2 listing history."""
