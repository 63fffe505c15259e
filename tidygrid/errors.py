"""Exceptions raised by jobs. None of these failures leaves a published table modified."""


class TidygridError(Exception):
    """Base class for all errors that the library raises explicitly."""


class MissingInputError(TidygridError):
    """A required table or folder does not exist."""


class MissingTableError(MissingInputError, KeyError):
    """A table is not in the release. Subclasses `KeyError` because a release is a mapping."""

    __str__ = Exception.__str__


class SchemaMismatchError(TidygridError):
    """A declared column is missing from an input or has a different type."""


class ConstraintViolationError(TidygridError):
    """Rows violate a key, grain or value constraint of the warehouse."""


class ConcurrentUpdateError(TidygridError):
    """Another job published to the same location first."""


class IncompleteBackupError(TidygridError):
    """A backup is missing a table or no longer contains the rows that were saved."""


class IncompleteDumpError(TidygridError):
    """A SQL dump is truncated, is missing a table or has rows that do not match the schema."""
