"""Building, loading, exporting and browsing the property graph."""
