"""Exceptions that abort a job."""

from collections.abc import Sequence


class QualityError(ValueError):
    """Data failed validation. `failures` lists every failed check, not just the first."""

    def __init__(self, subject: str, failures: Sequence[str]) -> None:
        super().__init__(f"{subject} failed validation: {'; '.join(failures)}")
        self.failures = list(failures)


class MissingTableError(FileNotFoundError):
    """A required input is missing, or no upstream stage has finished writing the table."""


class ChangedSettingsError(ValueError):
    """A run was resumed with traces or settings that differ from those it started with."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to a store while a batch was being prepared from its earlier state."""
