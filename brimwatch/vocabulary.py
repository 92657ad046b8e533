"""Labels and constants of the capacity model.

Dashboards and stored tables depend on these values, and several are part of column names, so they
are not configurable. Per-run settings are in `brimwatch.policy`.
"""

from typing import NamedTuple


class StorageProfile(NamedTuple):
    cluster_prefix: str
    platform: str


class Tier(NamedTuple):
    label: str
    low_fraction: float
    high_fraction: float
    quota: int


# Fallback label when the trace type or month folder cannot be parsed from a file path.
UNKNOWN = "Unknown"

# Extension of trace files (case-sensitive).
TRACE_SUFFIX = ".csv"

# The fields of a trace line that follow its timestamp, in file order.
MEASURES = (
    "cpu_cores",
    "cpu_capacity_mhz",
    "cpu_usage_mhz",
    "cpu_usage_pct",
    "memory_capacity_kb",
    "memory_usage_kb",
    "disk_read_kbps",
    "disk_write_kbps",
    "network_rx_kbps",
    "network_tx_kbps",
)
TRACE_WIDTH = 1 + len(MEASURES)

# Workload columns shared by the VM, cluster and monthly tables.
SPIKE_COUNT = "high_disk_spike_count"
WORKLOAD_METRICS = (
    "avg_memory_utilization_pct",
    "p95_memory_utilization_pct",
    "avg_disk_read_kbps",
    "avg_disk_write_kbps",
    "avg_disk_total_kbps",
    "p95_disk_total_kbps",
    "avg_network_total_kbps",
    SPIKE_COUNT,
)

# Cluster attribute columns, and the labels applied round-robin during cluster assignment.
CLUSTER_ATTRIBUTES = ("datacenter", "business_unit", "storage_platform")
DATACENTERS = ("Memphis", "Indianapolis", "Dallas", "Atlanta")
BUSINESS_UNITS = ("Logistics", "Operations", "Finance", "Customer Systems", "Analytics")
TRACE_TYPES = {
    "fastStorage": StorageProfile("FS", "Fast SAN-style storage"),
    "Rnd": StorageProfile("RND", "Mixed SAN/NAS-style storage"),
}

# Expected ranges of the inventory columns (inclusive).
INVENTORY_RANGES = {
    "raw_capacity_tb": (800, 2500),
    "protection_overhead_pct": (12, 22),
    "metadata_overhead_pct": (3, 6),
    "reserved_capacity_pct": (5, 10),
}

# Starting utilization tiers. The quota is how many of every 20 clusters a scenario assigns to the tier.
TIERS = (
    Tier("Low", 0.35, 0.60, 8),
    Tier("Watchlist", 0.60, 0.72, 5),
    Tier("Medium", 0.72, 0.82, 5),
    Tier("High", 0.82, 0.88, 2),
)
STARTING_FRACTION_RANGE = (TIERS[0].low_fraction, TIERS[-1].high_fraction)

# Forecasting models in order of increasing complexity. Ties are broken in favor of the simpler model.
MODELS = ("naive", "moving_average_7d", "exp_smoothing", "holt_linear")
MOVING_AVERAGE_DAYS = 7

# Utilization thresholds in percent, and planning horizons in days.
THRESHOLDS = (80, 85, 90)
HORIZONS = (30, 90, 180)

# Recommended action for each risk level, in order of decreasing severity.
RISK_ACTIONS = {
    "Critical": "Expand capacity immediately and validate workload drivers.",
    "High": "Plan capacity expansion within the next planning cycle.",
    "Medium": "Monitor weekly and optimize storage overhead.",
    "Low": "No immediate action required.",
}

# Prefix added to table names in dashboard exports.
EXPORT_PREFIX = "pbi_"

# Column name prefix that spreadsheet tools give an exported row index (case-insensitive).
INDEX_COLUMN_PREFIX = "unnamed:"
