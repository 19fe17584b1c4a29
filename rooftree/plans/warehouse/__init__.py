"""Load staging snapshots into the listing history, agency, agent and photo tables."""
