"""Constraint checks, data profiling and deletes that preserve referential integrity."""
