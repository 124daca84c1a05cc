"""DataFrame-to-DataFrame transformations. They take no storage paths and persist no tables."""
