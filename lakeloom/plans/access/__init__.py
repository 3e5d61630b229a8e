"""Table access control queries."""
