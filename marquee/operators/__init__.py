"""DataFrame-to-DataFrame operators: lookups, running aggregates, ordering, encoders."""
