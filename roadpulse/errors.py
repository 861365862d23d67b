"""Errors raised by roadpulse."""


class NotFoundError(LookupError):
    """A report has no rows to return (the store or the result is empty)."""


class MissingColumnError(ValueError):
    """A source lacks a column that the job cannot run without."""
