"""Exceptions that abort a job before it publishes any output."""


class IntegrityError(RuntimeError):
    """The data violates an integrity constraint that the job enforces."""


class UnreadableExportError(ValueError):
    """An export's files are corrupt or do not match the format their names indicate."""
