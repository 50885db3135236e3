"""Resumable multi-stage jobs."""
