"""Exception types that callers can handle separately."""


class RiskloomError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InputError(RiskloomError):
    """Raised when a path is unreadable or a table is missing a required column."""


class DataQualityError(RiskloomError):
    """Raised when data is readable but fails validation, e.g. it is empty or has only one class."""


class ModelError(RiskloomError):
    """Raised when a model is missing, incomplete, misconfigured or too large to send to executors."""
