"""Business views of customers, claims and calls."""
