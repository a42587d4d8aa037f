"""Exceptions raised by jobs."""

from collections.abc import Sequence


class JobError(RuntimeError):
    """Base exception for job failures."""


class InputError(JobError):
    """Non-retryable error raised when an input is missing, unreadable or empty."""


class GateFailure(JobError):
    """The processed data failed the quality gate and must not be published."""

    def __init__(self, failed_checks: Sequence[str]):
        self.failed_checks = tuple(failed_checks)
        super().__init__(f"quality gate failed: {', '.join(self.failed_checks)}")
