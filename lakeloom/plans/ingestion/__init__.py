"""CSV ingestion into bronze and silver tables."""
