"""Write-audit-publish quality gate for pipeline stages.

A stage writes its tables once, to a private staging area, and most check violations are counted during those
writes. The validation report then determines whether the staged output is published or discarded.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from brimwatch.errors import QualityError
from brimwatch.operators.checks import Audit
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint, run_concurrently
from brimwatch.sources.folders import StagedOutput, OutputFolder
from brimwatch.tables import Table

log = logging.getLogger(__name__)

_CHECK_REPORT_TABLE = Table(
    "checks",
    "stage string, table_name string, check_name string, violations bigint, passed boolean, blocks boolean",
)

# (table name, check name, violation count)
_ViolationCount = tuple[str, str, int]


class CheckResult(NamedTuple):
    """The result of one check. A failed check `blocks` unless the policy marks it as advisory."""

    table_name: str
    check_name: str
    violations: int
    passed: bool
    blocks: bool

    def __str__(self) -> str:
        return f"{self.table_name}.{self.check_name} ({self.violations})"


@dataclass(frozen=True)
class ValidationReport:
    """The results of all checks for one stage."""

    stage: str
    outcomes: list[CheckResult]

    @property
    def blocking(self) -> list[str]:
        return [str(result) for result in self.outcomes if result.blocks]

    def as_csv(self) -> str:
        rows = [
            _CHECK_REPORT_TABLE.columns,
            *([self.stage, *result] for result in self.outcomes),
        ]
        return "".join(",".join(map(str, row)) + "\n" for row in rows)


class PipelineRun:
    """The output folder and policy shared by the stages of a pipeline run."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.spark = spark
        self.policy = policy
        self.output = OutputFolder(spark, output_dir)

    @contextmanager
    def gate(self, stage: str) -> Iterator["Gate"]:
        """Open a quality gate for `stage`. Staged tables are discarded on exit unless the block publishes them."""
        with self.output.draft() as staged_output:
            yield Gate(self, stage, staged_output)

    def enforce(self, report: ValidationReport) -> None:
        """In strict mode, raise a single `QualityError` listing all blocking failures."""
        if self.policy.strict and report.blocking:
            raise QualityError(report.stage, report.blocking)

    def store(self, report: ValidationReport, staged_output: StagedOutput) -> None:
        """Publish a stage's tables together with its validation report."""
        staged_output.write_text(
            f"{_CHECK_REPORT_TABLE.name}/{report.stage}.csv", report.as_csv()
        )
        staged_output.publish()

    def check_report(self) -> DataFrame:
        """Read the check results of all stages that have published to this output folder."""
        return self.spark.read.csv(
            f"{self.output.root}/{_CHECK_REPORT_TABLE.name}",
            _CHECK_REPORT_TABLE.schema,
            header=True,
        )

    def failed_stages(self) -> set[str]:
        """Return the stages whose stored report has a failure that is blocking under this run's policy."""
        failures = self.check_report().filter("NOT passed").collect()
        return {
            check.stage
            for check in failures
            if check.check_name not in self.policy.advisory_checks
        }


class Gate:
    """Quality gate that holds one stage's unpublished tables and accumulates its check results."""

    def __init__(
        self, run: PipelineRun, stage: str, staged_output: StagedOutput
    ) -> None:
        self.draft = staged_output
        self.verdict = ValidationReport(stage, [])
        self._run = run

    def checkpoint(self, audit: Audit) -> DataFrame:
        """Checkpoint an intermediate result and count its violations in the same pass."""
        df, violation_counts = audit.during(checkpoint)
        self._record(
            (audit.table_name, *check_count) for check_count in violation_counts.items()
        )
        return df

    def write(
        self, results: Mapping[Table, DataFrame | Audit], *checks: DataFrame
    ) -> None:
        """Write tables to the staging area and evaluate any additional `checks`, all concurrently.

        Audited rows must be partitioned in their table's sort order, as returned by `with_group_stats`.
        """

        def write_table(
            table: Table, result: DataFrame | Audit
        ) -> list[_ViolationCount]:
            if isinstance(result, DataFrame):
                self.draft.write(table, result)
                return []
            _, violation_counts = result.during(partial(self.draft.write_ranges, table))
            return [
                (result.table_name, *check_count)
                for check_count in violation_counts.items()
            ]

        actions = [partial(write_table, *result) for result in results.items()]
        actions += [
            query.select("table_name", "check_name", "violations").collect
            for query in checks
        ]
        self._record(chain.from_iterable(run_concurrently(self._run.spark, actions)))

    def check(self, checks: DataFrame) -> None:
        """Evaluate `checks`, a DataFrame with one row per check."""
        self.write({}, checks)

    def publish(self) -> None:
        """Publish the staged output. In strict mode, a blocking failure raises `QualityError` instead."""
        self._run.enforce(self.verdict)
        self._run.store(self.verdict, self.draft)

    def _record(self, violation_counts: Iterable[_ViolationCount]) -> None:
        for table_name, check_name, violations in violation_counts:
            is_blocking = (
                violations > 0 and check_name not in self._run.policy.advisory_checks
            )
            self.verdict.outcomes.append(
                result := CheckResult(
                    table_name, check_name, violations, not violations, is_blocking
                )
            )
            if violations:
                log.warning("%s: check failed: %s", self.verdict.stage, result)
