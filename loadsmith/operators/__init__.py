"""DataFrame-to-DataFrame operators: selection, lookups, keys, dimensions, changes,
schedules, nested documents and graph components."""
