"""DataFrame transformations that define each warehouse layer, with no table reads or writes."""
