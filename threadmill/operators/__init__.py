"""DataFrame transformations and the persistent stores built on them."""
