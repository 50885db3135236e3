"""Jobs that find, prune and merge duplicate records."""
