"""DataFrame-to-DataFrame transformations that depend on schemas but not on table locations."""
