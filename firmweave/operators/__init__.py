"""DataFrame transformations that do not depend on paths, tables or the current time."""
