"""Pipeline settings that planners and operators can configure per run."""

from dataclasses import dataclass

# Checks whose failures are reported as warnings but do not block publishing.
ADVISORY_CHECKS = (
    "id",
    "vm_time",
    "disk_write_kbps",
    "memory_utilization",
    "used_above_usable",
    "one_file_per_vm",
    "thirty_days",
)


@dataclass(frozen=True)
class Policy:
    """Planning assumptions, validation rules and execution limits.

    Attributes:
        strict: fail at the first stage with a blocking check failure, before it publishes.
        advisory_checks: names of the checks whose failures are reported but never block.
        expected_year: expected year of the first sample in a trace file.
        profile_files: number of trace files to profile before ingestion.
        profile_lines: number of non-blank lines to profile per file.
        max_failure_rate: maximum fraction of data lines that may fail to parse.
        preview_rows: number of rows in the sample preview.
        sample_partitions: partition columns of the stored samples.
        sample_bucket_bytes: target bytes of raw text per bucket when bucketing samples by VM; 0 disables bucketing.
        spike_quantile: disk load above this quantile of the VM's own history is a spike.
        spike_reserve: incremental loads retain enough of a VM's highest disk loads for its history to grow by this
            factor. Higher values make full history rescans less frequent. Does not affect results.
        seed: random seed for the order in which VMs are assigned to clusters.
        clusters_per_type: maximum number of clusters per trace type.
        inventory_type: provenance label expected on every inventory row.
        retention_factor: fraction of written data that is retained on disk.
        horizon_days: forecast horizon in days.
        min_history: series with fewer observations are forecast with the naive model only.
        train_share: leading fraction of a series used as the training set in a backtest.
        weight_steps: number of steps from 0 to 1 in the grid search for smoothing weights.
        weight_refinements: number of refinement rounds, each searching around the best weights at half the step size.
        growth_days: number of most recent days used to compute a cluster's monthly growth.
        growth_quantile: growth at or above this quantile of all clusters counts as fast.
        target_fraction: target utilization for expansions and migrations, as a fraction of usable capacity.
        max_group_rows: keys with more rows are treated as skewed and spread across tasks. Does not affect results.
        max_group_values: percentiles of groups with more values are computed without sorting. Does not affect results.
    """

    strict: bool = False
    advisory_checks: tuple[str, ...] = ADVISORY_CHECKS
    expected_year: int = 2013
    profile_files: int = 2
    profile_lines: int = 20
    max_failure_rate: float = 0.05
    preview_rows: int = 1000
    sample_partitions: tuple[str, ...] = ("month",)
    sample_bucket_bytes: int = 128 << 20
    spike_quantile: float = 0.95
    spike_reserve: float = 2.0
    seed: int = 42
    clusters_per_type: int = 20
    inventory_type: str = "Simulated"
    retention_factor: float = 0.08
    horizon_days: int = 180
    min_history: int = 30
    train_share: float = 0.8
    weight_steps: int = 10
    weight_refinements: int = 0
    growth_days: int = 30
    growth_quantile: float = 0.75
    target_fraction: float = 0.8
    max_group_rows: int = 500_000
    max_group_values: int = 2_000_000

    def __post_init__(self) -> None:
        for name in (
            "max_failure_rate",
            "spike_quantile",
            "growth_quantile",
            "retention_factor",
        ):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie between 0 and 1")
        for name in ("train_share", "target_fraction"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(f"{name} must lie strictly between 0 and 1")
        for name in (
            "profile_files",
            "profile_lines",
            "preview_rows",
            "spike_reserve",
            "clusters_per_type",
            "horizon_days",
            "weight_steps",
            "growth_days",
            "max_group_rows",
            "max_group_values",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("sample_bucket_bytes", "weight_refinements"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.min_history * self.train_share < 2:
            raise ValueError(
                "min_history and train_share must leave two values to fit a trend on"
            )


DEFAULT_POLICY = Policy()
