"""Streaming jobs backfilled from the extracts."""
