"""User-facing exceptions for problems with inputs or storage locations."""


class SchemaError(ValueError):
    """A source is missing, lacks a required column, or has a column of the wrong type."""


class UnknownVersionError(LookupError):
    """The requested version has not been published."""


class VersionConflictError(RuntimeError):
    """Another run published the same version first."""
