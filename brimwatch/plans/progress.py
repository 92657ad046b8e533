"""Persistent tracking of the completed stages of a pipeline run."""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from brimwatch.errors import ChangedSettingsError
from brimwatch.sources import files
from brimwatch.sources.folders import OutputFolder
from brimwatch.tables import Table


class Stage(NamedTuple):
    name: str
    build: Callable[[], object]
    outputs: Sequence[Table]


class ProgressTracker:
    """Track stage completion with empty marker files under `<output>/progress`, one directory per attempt.

    Only the latest attempt is used. Its name includes a hash of the run's `settings`. A stage's marker is
    written after its tables and encodes their versions, so a corrupted or replaced table invalidates it.
    """

    def __init__(self, output: OutputFolder, settings: object) -> None:
        self._output = output
        self._settings = _digest(settings)
        self._folder = f"{output.root}/progress"
        self._attempts = files.names_in(output.spark, self._folder)

    def require_same_settings(self) -> None:
        if self._attempts and not self._attempts[-1].endswith(self._settings):
            raise ChangedSettingsError(
                f"The run in {self._output.root} had other traces or settings; start it anew."
            )

    def is_finished(self, stage: Stage) -> bool:
        has_all_outputs = all(map(self._output.has, stage.outputs))
        return (
            bool(self._attempts)
            and has_all_outputs
            and files.exists(self._output.spark, self._marker(stage))
        )

    def begin_attempt(self, reused_stages: Sequence[Stage]) -> None:
        """Start an attempt, invalidating all stages except `reused_stages`. Call this before modifying any table."""
        self._attempts.append(f"{len(self._attempts):06d}_{self._settings}")
        files.write_text(
            self._output.spark, f"{self._folder}/{self._attempts[-1]}/started"
        )
        for stage in reused_stages:
            self.record(stage)

    def record(self, stage: Stage) -> None:
        files.write_text(self._output.spark, self._marker(stage))

    def _marker(self, stage: Stage) -> str:
        versions = [self._output.written_at(table) for table in stage.outputs]
        return f"{self._folder}/{self._attempts[-1]}/{stage.name}_{_digest(versions)}"


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
