"""Jobs that ingest upstream data and keep the stored tables in sync with it."""
