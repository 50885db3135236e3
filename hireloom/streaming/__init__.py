"""Structured Streaming jobs that apply the on-write rules to incoming records."""
