"""Custom exceptions raised by tabkit jobs."""


class InputError(ValueError):
    """An input table, saved model or setting is invalid for the job."""


class ResultValidationError(RuntimeError):
    """A job's output failed validation."""


class SizeLimitExceededError(RuntimeError):
    """Data that must fit in a single process exceeded its size limit."""
