"""Dashboard datasets, one per visual, built from the stored results of a completed run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.operators import dashboards, forecasting, inventory, readings, rollups
from brimwatch.sources.folders import OutputFolder
from brimwatch.vocabulary import CLUSTER_ATTRIBUTES

SLICERS = ("cluster_name", *CLUSTER_ATTRIBUTES, "risk_level")
VISUALS = (
    "portfolio_kpis",
    "risk_distribution",
    "risk_ranking",
    "utilization_timeline",
    "free_capacity_by_month",
    "breach_detail",
    "workload_trend",
    "pressure_vs_utilization",
    "workload_matrix",
    "inventory_view",
    "model_performance",
)


class Dashboard:
    """Dashboard queries, with one method per entry in `VISUALS`.

    `filters` maps columns from `SLICERS` to the values to keep. Filters apply to the risk summary and
    propagate to every other table through `cluster_name`, as in a BI tool's star schema.
    """

    def __init__(
        self, output: OutputFolder, filters: Mapping[str, Sequence[str]] | None = None
    ) -> None:
        self._output = output
        self._filters = filters or {}

    def portfolio_kpis(self) -> DataFrame:
        """Return the executive KPIs as a single row."""
        return dashboards.compute_portfolio_kpis(self._risk)

    def risk_distribution(self) -> DataFrame:
        """Return the distribution of clusters by risk level."""
        return dashboards.risk_distribution(self._risk)

    def risk_ranking(self) -> DataFrame:
        """Rank all clusters by risk, most urgent first."""
        return dashboards.rank_by_risk(self._risk).orderBy("risk_rank")

    def utilization_timeline(self) -> DataFrame:
        """Combine estimated and forecast utilization into one timeline."""
        return dashboards.build_utilization_timeline(
            self._history, self.breach_detail()
        )

    def free_capacity_by_month(self) -> DataFrame:
        """Return the forecast free capacity per cluster and month."""
        return dashboards.aggregate_monthly_free_capacity(self.breach_detail())

    def breach_detail(self) -> DataFrame:
        """Return the daily forecast with its threshold breach flags."""
        return self._related(tables.FORECAST_RESULTS)

    def workload_trend(self) -> DataFrame:
        """Return disk throughput and spikes per cluster and day."""
        return rollups.build_workload_trend(self._related(tables.CLUSTER_DAILY_METRICS))

    def pressure_vs_utilization(self) -> DataFrame:
        """Compare each cluster's write rate to its utilization."""
        cluster_days = self._related(tables.CLUSTER_DAILY_METRICS)
        return dashboards.compare_write_load_to_utilization(
            cluster_days, self._history, self._risk
        )

    def workload_matrix(self) -> DataFrame:
        """Aggregate load by datacenter, business unit and cluster, with subtotals."""
        return rollups.build_workload_matrix(
            self._related(tables.CLUSTER_DAILY_METRICS)
        )

    def inventory_view(self) -> DataFrame:
        """Return raw and usable capacity with their provenance."""
        return inventory.build_inventory_view(self._related(tables.CAPACITY_INVENTORY))

    def model_performance(self) -> DataFrame:
        """Return each cluster's selected model and how often that model is selected."""
        return forecasting.summarize_model_performance(
            self._related(tables.MODEL_BACKTEST_RESULTS)
        )

    @property
    def _risk(self) -> DataFrame:
        risk_summary = self._output.read(tables.CAPACITY_RISK_SUMMARY)
        for column, values in self._filters.items():
            risk_summary = risk_summary.filter(F.col(column).isin(list(values)))
        return risk_summary

    @property
    def _history(self) -> DataFrame:
        return readings.to_history(self._related(tables.CLUSTER_CAPACITY_DAILY))

    def _related(self, table: tables.Table) -> DataFrame:
        df = self._output.read(table)
        return df.join(self._risk, "cluster_name", "left_semi") if self._filters else df
