"""Pipeline stages. Jobs write tables, update the logs and raise when a quality check fails."""
