"""Exceptions that a scheduler or an operator is expected to act on."""


class TallyhouseError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class SnapshotNotFound(TallyhouseError, FileNotFoundError):
    """Raised when a required snapshot is missing from a job's input layer."""


class SchemaMismatch(TallyhouseError, ValueError):
    """Raised when a table has missing, unnamed or ambiguous columns."""


class QualityGateFailed(TallyhouseError):
    """Raised when at least one validation check fails."""
