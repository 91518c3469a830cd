"""DataFrame-to-DataFrame transformations. They do not read tables, and write only to scratch space."""
