"""DataFrame-to-DataFrame transformations. They do not load inputs or store results."""
