"""Read-only reports on the catalogues. Each returns a DataFrame without writing any tables."""
