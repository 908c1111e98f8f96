"""DataFrame transformations: ordering, cleaning, features, metrics and summaries."""
