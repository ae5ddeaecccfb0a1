"""General-purpose DataFrame transformations designed to tolerate key skew."""
