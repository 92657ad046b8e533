"""Resumable end-to-end pipeline from raw traces to risk levels and dashboard exports."""

import logging
import time
from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from brimwatch import tables
from brimwatch.operators import readings
from brimwatch.operators.checks import union_results
from brimwatch.plans import stages
from brimwatch.plans.exports import EXPORT_MANIFEST, export_of, export_tables
from brimwatch.plans.inputs import Inputs
from brimwatch.plans.progress import ProgressTracker, Stage
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.sources import files
from brimwatch.sources.buckets import BucketedTable
from brimwatch.sources.deliveries import Delivery, open_delivery
from brimwatch.sources.folders import has_input

log = logging.getLogger(__name__)

RESULT_TABLES = (
    tables.RAW_DATA_PROFILE,
    tables.VM_METRICS_CLEANED,
    tables.VM_DAILY_METRICS,
    *tables.DASHBOARD_TABLES,
)

# These settings do not affect the stored rows, so they may change when a run is resumed.
_RESUME_SAFE_SETTINGS = (
    "strict",
    "advisory_checks",
    "sample_partitions",
    "sample_bucket_bytes",
    "max_group_rows",
    "max_group_values",
)


class FullRun(PipelineRun):
    """A run of all pipeline stages in order, each reading the stored output of upstream stages.

    Args:
        traces_dir: directory containing the raw trace files or the two tables of a loaded delivery.
        specs: cluster specifications, including each cluster's capacity.
        output_dir: directory for output tables, validation reports and progress markers.
        placements: VM-to-cluster mapping. If omitted, VMs are assigned to the clusters
            `FS-CLUSTER-01`, `RND-CLUSTER-01` and so on, which `specs` should then describe.
    """

    def __init__(
        self,
        spark: SparkSession,
        traces_dir: str,
        specs: DataFrame,
        output_dir: str | None = None,
        policy: Policy = DEFAULT_POLICY,
        placements: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, output_dir, policy)
        self._traces_dir = traces_dir
        self._given_placements = placements
        self._specs = specs

    def execute(
        self,
        resume: bool = False,
        stop_after: str | None = None,
        rebuild: str | None = None,
    ) -> list[Stage]:
        """Run the stages, up to and including `stop_after`, and return those that were reused.

        With `resume`, stages completed by the latest attempt are reused until the first incomplete stage or the one
        named by `rebuild`. Strict mode never reuses a stage whose output was written despite a blocking failure.
        """
        planned = self.stages()
        if stop_after is not None:
            stage_names = [stage.name for stage in planned]
            if stop_after not in stage_names:
                raise ValueError(f"stop_after must be one of {', '.join(stage_names)}")
            planned = planned[: stage_names.index(stop_after) + 1]
        progress = ProgressTracker(self.output, self._settings())
        reuse_candidates = list(takewhile(lambda stage: stage.name != rebuild, planned))
        reused = self._reusable(reuse_candidates, progress) if resume else []
        if reused:
            log.info("reusing %s", ", ".join(stage.name for stage in reused))
        if pending := planned[len(reused) :]:
            progress.begin_attempt(reused)
        for stage in pending:
            start_time = time.monotonic()
            stage.build()
            progress.record(stage)
            log.info(
                "%s: finished in %.1f s", stage.name, time.monotonic() - start_time
            )
        return reused

    def stages(self) -> list[Stage]:
        """Return the stages of this run in execution order."""
        assignment = Stage("assignment", self._assign, [tables.VM_CLUSTER_MAPPING])
        exports = [EXPORT_MANIFEST, *map(export_of, tables.DASHBOARD_TABLES)]
        return [
            Stage("profile", self._profile, [tables.RAW_DATA_PROFILE]),
            Stage("ingest", self._ingest, [tables.VM_METRICS_CLEANED]),
            Stage("vm_days", self._summarize_vms, [tables.VM_DAILY_METRICS]),
            *([assignment] if self._given_placements is None else []),
            Stage(
                "cluster_rollups",
                self._roll_up,
                [tables.CLUSTER_DAILY_METRICS, tables.CLUSTER_MONTHLY_METRICS],
            ),
            Stage("inventory", self._take_inventory, [tables.CAPACITY_INVENTORY]),
            Stage(
                "usage",
                self._estimate,
                [tables.CLUSTER_CAPACITY_DAILY, tables.CLUSTER_CAPACITY_MONTHLY],
            ),
            Stage(
                "forecast",
                self._forecast,
                [tables.MODEL_BACKTEST_RESULTS, tables.FORECAST_RESULTS],
            ),
            Stage("risk", self._score_risk, [tables.CAPACITY_RISK_SUMMARY]),
            Stage("export", lambda: export_tables(self.output), exports),
        ]

    def _settings(self) -> tuple:
        """Return the settings that must be unchanged to resume a run."""
        policy = {
            name: value
            for name, value in asdict(self.policy).items()
            if name not in _RESUME_SAFE_SETTINGS
        }
        return (
            files.qualify_path(self.spark, self._traces_dir),
            policy,
            [stage.name for stage in self.stages()],
        )

    def _reusable(
        self, candidates: Sequence[Stage], progress: ProgressTracker
    ) -> list[Stage]:
        progress.require_same_settings()
        finished = list(takewhile(progress.is_finished, candidates))
        failed = self.failed_stages() if finished and self.policy.strict else set()
        return list(takewhile(lambda stage: stage.name not in failed, finished))

    @cached_property
    def _delivery(self) -> Delivery:
        return open_delivery(self.spark, self._traces_dir)

    @property
    def _placements(self) -> DataFrame:
        placements = self._given_placements
        return (
            self.output.read(tables.VM_CLUSTER_MAPPING)
            if placements is None
            else placements
        )

    @property
    def _history(self) -> DataFrame:
        return readings.to_history(self.output.read(tables.CLUSTER_CAPACITY_DAILY))

    def _profile(self) -> None:
        stages.profile_delivery(self, self._delivery)

    def _ingest(self) -> None:
        stages.ingest(self, self._delivery, despite_failures=True)

    def _summarize_vms(self) -> None:
        def to_samples(df: DataFrame) -> DataFrame:
            return df.withColumnRenamed("datetime", "sample_time")

        samples = to_samples(self.output.read(tables.VM_METRICS_CLEANED))
        with self.output.by_buckets(tables.VM_METRICS_CLEANED) as bucketed:
            stages.summarize_vms(
                self,
                samples,
                bucketed and BucketedTable(bucketed.table, to_samples(bucketed.rows)),
            )

    def _assign(self) -> None:
        stages.assign_clusters(self, self.output.read(tables.VM_DAILY_METRICS))

    def _roll_up(self) -> None:
        stages.roll_up_clusters(
            self,
            self.output.read(tables.VM_DAILY_METRICS),
            self._placements,
            self._specs,
        )

    def _take_inventory(self) -> None:
        stages.take_inventory(self, self._placements, self._specs)

    def _estimate(self) -> None:
        starting_fractions = self._specs.select("cluster_name", "starting_fraction")
        capacities = self.output.read(tables.CAPACITY_INVENTORY).join(
            starting_fractions, "cluster_name", "left"
        )
        stages.estimate_usage(
            self, self.output.read(tables.CLUSTER_DAILY_METRICS), capacities
        )

    def _forecast(self) -> None:
        stages.forecast(self, self._history)

    def _score_risk(self) -> None:
        forecast = self.output.read(tables.FORECAST_RESULTS)
        stages.score_risk(
            self, self._history, forecast, self.output.read(tables.CAPACITY_INVENTORY)
        )


def create_run_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> FullRun:
    """Create a run from the delivery and reference tables in `data_dir`, without executing it."""
    inputs = Inputs(spark, data_dir, policy, verify=True)
    placements = (
        inputs.placements if has_input(spark, data_dir, tables.VM_PLACEMENTS) else None
    )
    return FullRun(spark, data_dir, inputs.specs, output_dir, policy, placements)


def run_traces_to_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run every stage from raw traces to dashboard exports, and return the risk summary.

    VMs are assigned to clusters only if the `vm_placements` table is missing.
    """
    run = create_run_from_tables(spark, data_dir, output_dir, policy)
    run.execute()
    return run.output.read(tables.CAPACITY_RISK_SUMMARY)


def export_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the eight result tables as CSV and return the manifest built by reading them back.

    Stages with no output in `output_dir` are run first. The exports are always rewritten.
    """
    run = create_run_from_tables(spark, data_dir, output_dir, policy)
    run.execute(resume=True, rebuild="export")
    return run.output.read(EXPORT_MANIFEST)


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    stop_after: str = "inventory",
) -> DataFrame:
    """Stop a run midway, resume it, and return each table's row count and whether it was reused.

    The resumed run relies only on persisted state, so this verifies that restarts work on the
    target file system.
    """
    stopped_run = create_run_from_tables(spark, data_dir, output_dir, policy)
    stopped_run.execute(stop_after=stop_after)
    resumed_run = create_run_from_tables(
        spark, data_dir, stopped_run.output.root, policy
    )
    reused_tables = {
        table for stage in resumed_run.execute(resume=True) for table in stage.outputs
    }
    return union_results(
        resumed_run.output.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{table in reused_tables} AS reused",
        )
        for table in RESULT_TABLES
    )
