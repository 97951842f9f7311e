"""Jobs that compute user spend and shop revenue."""
