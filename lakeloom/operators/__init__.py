"""DataFrame transformations. None of them modifies a layer table or the stored graph."""
