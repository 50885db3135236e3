"""Spark jobs that migrate, clean, validate and report on applicant-tracking data."""

__version__ = "0.1.0"
