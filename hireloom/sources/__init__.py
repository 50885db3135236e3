"""Read table folders, exports and the change feed, and publish results."""
