"""Approximate checks that are cheap enough to run before the exact ones."""
