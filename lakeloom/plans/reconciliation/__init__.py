"""Reconciliation of row counts and amounts."""
