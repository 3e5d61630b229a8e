"""Key and referential integrity audits."""
