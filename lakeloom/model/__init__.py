"""Data model definitions that drive the jobs: entities, keys, relationships and quality rules."""
