"""DataFrame transformations and table maintenance."""
