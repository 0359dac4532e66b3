"""DataFrame transformations shared across queries. All are designed to tolerate key skew."""
