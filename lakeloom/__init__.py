"""Spark jobs that turn raw insurance and contact-centre extracts into validated tables and a property graph."""

__version__ = "0.1.0"
