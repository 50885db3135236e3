"""Read-only feeds and aggregates."""
