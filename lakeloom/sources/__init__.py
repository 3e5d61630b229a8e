"""Readers and writers for extracts, landed CSV files, lakehouse tables, logs and the graph store."""
