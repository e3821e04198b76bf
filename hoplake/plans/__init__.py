"""DataFrame transformations over listings and fetches."""
