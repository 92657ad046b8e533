"""Atomically replace multiple tables in a folder, without copying data or losing previous versions.

New versions are written to a hidden staging folder next to the tables they replace. The commit point is the
creation of a small manifest that lists them. Before that, staged entries are ignored. After it, they are the
current versions and are renamed into place; if a run is interrupted, the next writer completes the renames.

Replaced versions are archived in `_replaced`. They are the output of an earlier run, so they are never deleted.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from brimwatch.sources import files

REPLACED_DIR = "_replaced"
_COMMITS_DIR = "_publishing"


class Publication:
    """An atomic update to a set of entries under `root`. Each entry supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self._spark = spark
        self._root = root
        self.name = name or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        # A new `root` is created only on commit, so until then its output is staged in a sibling folder.
        child_dir = f"{root}/_draft-{self.name}"
        sibling_dir = f"{root.rstrip('/')}_draft-{self.name}"
        self.draft = (
            child_dir
            if files.exists(spark, root) and not files.exists(spark, sibling_dir)
            else sibling_dir
        )
        self._commit = f"{root}/{_COMMITS_DIR}/{self.name}"

    @property
    def is_under_way(self) -> bool:
        """Whether the publication is committed but may still have entries in the staging folder."""
        return files.exists(self._spark, self._commit)

    def entries(self) -> list[str]:
        """Return the relative paths in the commit manifest of a pending publication."""
        return files.read_text(self._spark, self._commit).splitlines()

    def commit(self, entries: Sequence[str]) -> None:
        """Atomically publish `entries`, given as paths relative to the staging folder."""
        for pending in _list_pending_publications(self._spark, self._root):
            if set(pending.entries()) & set(entries):
                pending.move_into_place()
        files.write_text(self._spark, f"{self.draft}/_entries", "\n".join(entries))
        files.move(self._spark, f"{self.draft}/_entries", self._commit)
        self.move_into_place()

    def move_into_place(self) -> None:
        """Move committed entries that are still staged to their final paths. Safe to retry after an interruption."""
        for entry in self.entries():
            staged_path = f"{self.draft}/{entry}"
            target_path = f"{self._root}/{entry}"
            if files.exists(self._spark, staged_path):
                if files.exists(self._spark, target_path):
                    files.move(
                        self._spark,
                        target_path,
                        f"{self._root}/{REPLACED_DIR}/{self.name}/{entry}",
                    )
                files.move(self._spark, staged_path, target_path)
        files.move(self._spark, self._commit, f"{self.draft}/_entries")


def _list_pending_publications(spark: SparkSession, root: str) -> list[Publication]:
    return [
        Publication(spark, root, name)
        for name in files.names_in(spark, f"{root}/{_COMMITS_DIR}")
    ]


def resolve_committed_path(spark: SparkSession, root: str, entry: str) -> str:
    """Locate the committed version of `entry`: its final path, or its staged path if the move was interrupted."""
    for pending in _list_pending_publications(spark, root):
        if (
            files.exists(spark, f"{pending.draft}/{entry}")
            and entry in pending.entries()
        ):
            return f"{pending.draft}/{entry}"
    return f"{root}/{entry}"
