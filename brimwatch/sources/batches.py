"""Parquet tables updated incrementally through atomic batch commits.

A batch writes its changes to one or more tables into new directories, then commits them atomically with an empty
marker file. Readers only see committed directories, so a failure at any point leaves the last committed state
intact, and a retried batch is not applied twice. A store supports one writer at a time.

The cost of a batch scales with its changes, not the store size. A table with a `period` is partitioned by date, and
a batch reads only the partitions it affects. Small directories use tiered compaction: every 8th batch merges the
previous 7, every 64th the previous 63, and so on. A reader therefore opens at most a few dozen directories, and a
row is rewritten once per tier. Existing files are never overwritten or deleted.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brimwatch.errors import ConcurrentWriteError, MissingTableError
from brimwatch.session import run_concurrently, new_output_path
from brimwatch.sources import files
from brimwatch.sources.folders import conform_to_schema
from brimwatch.tables import Table

BATCHES_PER_MERGE = 8


class Commit(NamedTuple):
    """The commit at the 1-based `position`. `batch_id` is the latest streaming batch ID, or -1 if there is none."""

    position: int
    batch_id: int
    attempt: str

    @property
    def first_position(self) -> int:
        """The position of the oldest batch included in this commit's directories."""
        span = 1
        while self.position % (span * BATCHES_PER_MERGE) == 0:
            span *= BATCHES_PER_MERGE
        return self.position - span + 1


class BatchStore:
    """A set of tables under `root`. Tables with a key are upserted; those without one are append-only.

    If `root` is omitted, a new store is created under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_output_path(spark)

    def batch_count(self) -> int:
        """Return the number of committed batches, using binary search to avoid listing all commit markers."""
        upper_bound = 1
        while self._commit_at(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda position: not self._commit_at(position),
        )

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first. Superseded commits are never read again."""
        active_commits, position = [], self.batch_count()
        while position:
            active_commits.append(self._commit_at(position))
            position = active_commits[-1].first_position - 1
        return active_commits[::-1]

    def has(self, batch_id: int) -> bool:
        """Return whether `batch_id` or a later batch has been committed."""
        latest_commit = self._commit_at(self.batch_count())
        return latest_commit is not None and batch_id <= latest_commit.batch_id

    def read(
        self,
        table: Table,
        periods: Iterable[str] | None = None,
        only: DataFrame | None = None,
        commits: Sequence[Commit] | None = None,
    ) -> DataFrame:
        """Read `table`. If `periods` is given, all other partitions are pruned.

        `only` holds some or all of the table's key columns. Non-matching rows are dropped before versions are ranked.
        """
        commits = self.commits() if commits is None else commits
        df = self.versions(table, commits, periods)
        if only is not None:
            df = df.join(
                only, [name for name in table.key if name in only.columns], "left_semi"
            )
        return (_get_latest_versions(table, df) if len(commits) > 1 else df).drop(
            "version"
        )

    def versions(
        self,
        table: Table,
        commits: Sequence[Commit],
        periods: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read all row versions in `commits`. `version` is the position of the batch that wrote the row."""
        folders = [self.folder(table, commit) for commit in commits]
        if table.period and folders:
            period_filter = None if periods is None else set(periods)
            folders = [
                path
                for folder in folders
                for path in self._period_folders(folder, period_filter)
            ]
        versioned_table = Table(table.name, f"{table.schema}, version bigint")
        if not folders:
            return empty_dataframe(self.spark, versioned_table)
        return self.spark.read.schema(versioned_table.schema).parquet(*folders)

    def folder(self, table: Table, commit: Commit) -> str:
        return f"{self.root}/{table.name}/{commit.position:012d}_{commit.attempt}"

    @contextmanager
    def batch(self, batch_id: int | None = None) -> Iterator["Batch"]:
        """Start the next batch and commit it on successful exit. The batch must write every table in the store.

        Batch IDs, if given, must be strictly increasing.
        """
        prior_commits = self.commits()
        position, latest_id = prior_commits[-1][:2] if prior_commits else (0, -1)
        if batch_id is not None and batch_id <= latest_id:
            raise ValueError(f"batch {batch_id} is already part of {self.root}")
        commit = Commit(
            position + 1, latest_id if batch_id is None else batch_id, uuid.uuid4().hex
        )
        yield Batch(self, prior_commits, commit)
        if self._commit_at(commit.position):
            raise ConcurrentWriteError(
                f"{self.root} has changed since batch {commit.position} began; run it again"
            )
        files.write_text(
            self.spark,
            f"{self._marker_folder(commit.position)}/{commit.attempt}_{commit.batch_id}",
        )

    def _marker_folder(self, position: int) -> str:
        return f"{self.root}/commits/{position:012d}"

    def _commit_at(self, position: int) -> Commit | None:
        for marker in files.names_in(self.spark, self._marker_folder(position)):
            attempt, batch_id = marker.split("_")
            return Commit(position, int(batch_id), attempt)
        return None

    def _period_folders(self, folder: str, period_filter: set[str] | None) -> list[str]:
        if not files.exists(self.spark, folder):
            raise MissingTableError(f"{folder} is committed but does not exist")
        name_parts = (
            name.partition("=") for name in files.names_in(self.spark, folder)
        )
        periods = (period for column, _, period in name_parts if column == "period")
        return [
            f"{folder}/period={period}"
            for period in periods
            if period_filter is None or period in period_filter
        ]


class Batch:
    """The pending changes of one batch. Reads include the batch's own uncommitted writes."""

    def __init__(
        self, store: BatchStore, prior_commits: list[Commit], commit: Commit
    ) -> None:
        self._store = store
        self._commit = commit
        self._kept = [
            prior for prior in prior_commits if prior.position < commit.first_position
        ]
        self._taken_in = prior_commits[len(self._kept) :]
        self._written: set[Table] = set()

    def read(
        self,
        table: Table,
        periods: Iterable[str] | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        recent_commits = [self._commit] if table in self._written else self._taken_in
        return self._store.read(table, periods, only, self._kept + recent_commits)

    def changes(self, table: Table) -> DataFrame:
        """Return the rows that `write` added to `table` in this batch."""
        return (
            self._store.versions(table, [self._commit])
            .filter(f"version = {self._commit.position}")
            .drop("version")
        )

    def write(self, table: Table, rows: DataFrame) -> None:
        """Upsert `rows`, replacing all stored rows with a matching key. Append if `table` has no key."""
        rows = conform_to_schema(rows, table).selectExpr(
            "*", f"{self._commit.position}L AS version"
        )
        if self._taken_in:
            rows = _get_latest_versions(
                table, rows.unionByName(self._store.versions(table, self._taken_in))
            )
        if table.period:
            rows = rows.withColumn("period", _period_expr(table)).hint(
                "rebalance", "period"
            )
        rows.write.parquet(
            self._store.folder(table, self._commit),
            partitionBy="period" if table.period else None,
        )
        self._written.add(table)

    def adopt(self, table: Table, staging_dir: str) -> None:
        """Like `write`, but move a `staging_dir` of Parquet files into place. A missing directory means no rows.

        The files must match the table's schema. Moved rows have no `version`. Falls back to rewriting the data if
        it must be ranked by version, partitioned by period or compacted with earlier batches.
        """
        spark = self._store.spark
        if not files.exists(spark, staging_dir):
            self.write(table, empty_dataframe(spark, table))
        elif table.key or table.period or self._taken_in:
            self.write(table, spark.read.schema(table.schema).parquet(staging_dir))
        else:
            files.move(spark, staging_dir, self._store.folder(table, self._commit))
            self._written.add(table)

    def write_all(self, results: Mapping[Table, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self._store.spark,
            [partial(self.write, table, df) for table, df in results.items()],
        )


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def collect_periods(table: Table) -> Column:
    """Build an aggregate expression that collects the distinct periods of the input rows, as defined by `table`."""
    return F.collect_set(_period_expr(table))


def iter_periods(table: Table, rows: DataFrame) -> Iterator[str]:
    """Yield the distinct periods in `rows`. Evaluation is lazy, so reading an empty store does not trigger a scan."""
    yield from rows.select(collect_periods(table)).first()[0]


def _period_expr(table: Table) -> Column:
    return F.expr(f"coalesce(string({table.period}), 'unknown')")


def _get_latest_versions(table: Table, versions_df: DataFrame) -> DataFrame:
    if not table.key:
        return versions_df
    version_window = Window.partitionBy(*table.key).orderBy(F.desc("version"))
    return (
        versions_df.withColumn("age", F.rank().over(version_window))
        .filter("age = 1")
        .drop("age")
    )
