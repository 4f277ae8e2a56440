"""Exceptions for failures that an operator can act on."""


class TermshiftError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InvalidCampaign(TermshiftError, ValueError):
    """The campaign parameters are invalid or match no packages."""


class SchemaError(TermshiftError):
    """A table or column is missing, or a column has the wrong type."""


class NotFound(TermshiftError):
    """The requested warehouse version or run step does not exist."""


class BackupError(TermshiftError):
    """A backup would be overwritten, or is not safe to restore from."""


class RunConflict(TermshiftError):
    """Another run published first, or a run id was reused for a different job."""


class ReconciliationError(TermshiftError):
    """Written dates failed reconciliation against their before-image, so nothing was published."""


class RunStopped(TermshiftError):
    """A run stopped after the requested step. Rerun with the same run id to resume."""
