"""Exceptions for errors that the user can fix. The CLI reports them without a traceback."""


class FirmweaveError(Exception):
    """Base class for firmweave exceptions."""


class MissingColumnsError(FirmweaveError, ValueError):
    """Raised when a column required by the source schema is missing or duplicated in a table or export."""


class SetupError(FirmweaveError, RuntimeError):
    """Raised when the directories passed to a job are missing or unsafe to use."""
