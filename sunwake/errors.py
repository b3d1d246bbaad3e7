"""Exceptions raised by the jobs."""


class MissingInputError(ValueError):
    """A required table, file or column is missing or contains no usable data."""


class LayoutError(ValueError):
    """The requested partition layout differs from the one the table was created with."""


class StepFailedError(RuntimeError):
    """A pipeline step failed. The message names the step, and the original exception is chained."""
