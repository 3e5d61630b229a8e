"""Graph structure analytics."""
