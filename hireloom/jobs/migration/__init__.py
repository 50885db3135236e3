"""Jobs that migrate data from the legacy schema to the normalised schema."""
