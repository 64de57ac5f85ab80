"""Exceptions that callers can handle. The CLI logs them without a stack trace."""


class LinkloomError(Exception):
    """Base class of all errors raised by this package."""


class MissingCheckpointDirError(LinkloomError):
    """The session has no shared checkpoint directory configured for intermediate results."""


class EmptyInputError(LinkloomError):
    """A job has no data to process; ``stage`` is the first stage that produced no rows."""

    def __init__(self, stage: str, detail: str):
        super().__init__(f"no {stage} found: {detail}")
        self.stage = stage


class ConvergenceError(LinkloomError):
    """The iteration limit was reached before converging to the requested tolerance."""


class CheckpointMismatchError(LinkloomError):
    """The checkpoint was written for a different input or different parameters."""
