"""Exceptions raised when a job's data fails validation and cannot be published."""


class DataError(Exception):
    """Base class for data problems that prevent a job from continuing."""


class NoDataError(DataError):
    """No valid data is left to publish."""


class SchemaError(DataError):
    """A required column is missing or has the wrong type."""


class ReconciliationError(DataError):
    """Two totals failed to reconcile."""
