"""DataFrame transformations that implement business rules, independent of storage locations."""
