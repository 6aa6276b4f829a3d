"""DataFrame transformations that extract, reshape, clean and validate crawled data."""
