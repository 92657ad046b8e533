"""Access to the input tables of a data directory and the derived views shared across jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brimwatch import tables
from brimwatch.operators import (
    forecasting,
    inventory,
    placement,
    readings,
    risk,
    rollups,
    workload,
)
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.sources.folders import read_input


class Inputs:
    """Lazy loader for input tables, so a job requires only the tables it reads.

    If `verify` is set, each table's stored schema is validated on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        policy: Policy = DEFAULT_POLICY,
        verify: bool = False,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._policy = policy
        self._verify = verify
        self._opened: dict[tables.Table, DataFrame] = {}

    def __getitem__(self, table: tables.Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_input(
                self._spark, self._data_dir, table, self._verify
            )
        return self._opened[table]

    @property
    def samples(self) -> DataFrame:
        return self[tables.VM_SAMPLES]

    @property
    def placements(self) -> DataFrame:
        return self[tables.VM_PLACEMENTS]

    @property
    def specs(self) -> DataFrame:
        return self[tables.CLUSTER_SPECS]

    @property
    def readings(self) -> DataFrame:
        return self[tables.CAPACITY_READINGS]

    @property
    def capacities(self) -> DataFrame:
        """Cluster specs with each cluster's usable capacity."""
        return inventory.with_usable_capacity(self.specs)

    def cluster_days(
        self, metrics: Sequence[str] = ("avg_disk_write_kbps",)
    ) -> DataFrame:
        """Aggregate daily cluster workload for `metrics` only, to avoid computing unused percentiles."""
        vm_daily_df = workload.compute_vm_daily_metrics(
            self.samples, metrics, self._policy
        )
        return rollups.aggregate_cluster_daily(
            placement.join_placements(vm_daily_df, self.placements)
        )

    @cached_property
    def history(self) -> DataFrame:
        """Measured capacity by cluster and day."""
        return readings.build_measured_history(self.readings)

    @property
    def series(self) -> DataFrame:
        """Measured capacity as one time series per cluster."""
        return forecasting.build_capacity_series(self.history)

    @property
    def plans(self) -> DataFrame:
        """The owners' demand plans, converted to the forecast schema."""
        return risk.demand_plans_to_forecast(self[tables.DEMAND_PLANS])

    @property
    def planned_days(self) -> DataFrame:
        """Daily demand plan rows after each cluster's latest reading, with utilization and breach flags."""
        return risk.join_forecast_to_state(
            risk.get_current_state(self.history, self._policy), self.plans
        )

    @property
    def outlook(self) -> DataFrame:
        """One row per cluster with its measured state and the projections from its demand plan."""
        return risk.build_cluster_outlook(self.history, self.plans, self._policy)

    @property
    def described_outlook(self) -> DataFrame:
        """`outlook` enriched with datacenter, business unit and storage platform."""
        return placement.with_cluster_attributes(self.outlook, self.specs)
