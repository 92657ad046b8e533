"""What each stage's result must satisfy before it is published.

An `audit_` function gives checks that are counted while the stage writes or checkpoints the rows. A `check_`
function gives the results of a query of its own, for what needs another grouping than the table's order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.functions.columns import or_zero
from brimwatch.operators import profiling, traces
from brimwatch.operators.checks import (
    Audit,
    combine,
    differences,
    in_groups,
    offending,
    outside,
    presence,
    side_by_side,
    tally,
    unless_some,
    unpopulated,
)
from brimwatch.operators.placement import NAMES_A_CLUSTER
from brimwatch.operators.rollups import cluster_monthly
from brimwatch.policy import Policy
from brimwatch.vocabulary import (
    BUSINESS_UNITS,
    DATACENTERS,
    RISK_ACTIONS,
    SPIKE_COUNT,
    STARTING_FRACTION_RANGE,
    TIERS,
    TRACE_TYPES,
)

INVENTORY_PROBLEMS = ("no_spec", "bad_label", "bad_usable", "out_of_range")

_IS_REPEAT = "NOT is_first"


def audit_profiles(profiles: DataFrame, policy: Policy) -> Audit:
    """There must be traces, and none of the profiled ones may have a format fault."""
    faults = {
        name: offending(fault)
        for name, fault in profiling.format_faults(policy).items()
    }
    return Audit(
        profiles,
        tables.RAW_DATA_PROFILE.name,
        {"traces_found": unless_some(), **faults},
    )


def audit_ingestion(statistics: DataFrame, policy: Policy) -> Audit:
    """There must be samples, all from known folders, and few failed lines."""
    return Audit(
        statistics, tables.VM_METRICS_CLEANED.name, traces.ingestion_violations(policy)
    )


def audit_census(census: DataFrame) -> Audit:
    """No sample may have a negative disk rate, or use more memory than its VM has."""
    faults = {
        fault: or_zero(F.sum(fault))
        for fault in ("negative_disk_rate", "memory_utilization")
    }
    return Audit(census, tables.VM_DAILY_METRICS.name, faults)


def audit_vm_days(vm_days: DataFrame) -> Audit:
    """A fleet without any spike fails too: its feed has most likely frozen."""
    table = tables.VM_DAILY_METRICS
    return Audit(
        in_groups(vm_days, table, ["vm_id", "date"]),
        table.name,
        {
            "keys_populated": unpopulated("vm_id", "trace_type", "date"),
            "one_row_per_vm_and_date": offending(_IS_REPEAT),
            "some_spike": unless_some(f"{SPIKE_COUNT} > 0"),
        },
    )


def check_cluster_sizes(placements: DataFrame, table_name: str) -> DataFrame:
    """No cluster may have a single VM, unless there are too few VMs to give each two."""
    members = (
        placements.filter(NAMES_A_CLUSTER).select("cluster_name", "vm_id").distinct()
    )
    sizes = side_by_side(
        members.groupBy("cluster_name")
        .count()
        .selectExpr("count(*) AS clusters", "count_if(count = 1) AS lonely"),
        members.selectExpr("count(DISTINCT vm_id) AS vms"),
    )
    return tally(
        sizes,
        table_name,
        {"two_vms_per_cluster": F.expr("if(vms < 2 * clusters, 0, lonely)")},
    )


def audit_labels(mapping: DataFrame) -> Audit:
    """Every cluster of a mapping must have a valid site, owner and platform."""
    return Audit(
        mapping,
        tables.VM_CLUSTER_MAPPING.name,
        {
            "valid_datacenter": outside("datacenter", DATACENTERS),
            "valid_business_unit": outside("business_unit", BUSINESS_UNITS),
            "valid_storage_platform": outside(
                "storage_platform", (kind.platform for kind in TRACE_TYPES.values())
            ),
        },
    )


def check_mapping(roster: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every VM of the `roster` must be mapped once, with its own type, and not be alone in its cluster."""
    name = tables.VM_CLUSTER_MAPPING.name
    vms = presence({"seen": roster, "mapped": mapping}, ["vm_id", "trace_type"])
    mapped_once = tally(
        vms, name, {"every_vm_mapped_once": offending("seen != 1 OR mapped != 1")}
    )
    return combine([mapped_once, check_cluster_sizes(mapping, name)])


def audit_placement(vm_days: DataFrame) -> Audit:
    """`vm_days` carry the `reason` why they reach no cluster, if they do not."""
    return Audit(
        vm_days,
        tables.CLUSTER_DAILY_METRICS.name,
        {"all_vm_days_placed": offending("reason IS NOT NULL")},
    )


def _audit_rollup(rows: DataFrame, table: tables.Table, **further: Column) -> Audit:
    return Audit(
        in_groups(rows, table),
        table.name,
        {
            "keys_populated": unpopulated(*table.order),
            "unique_keys": offending(_IS_REPEAT),
            "has_vms": offending("(vm_count > 0) IS NOT TRUE"),
            **further,
        },
    )


def audit_cluster_days(daily: DataFrame) -> Audit:
    """Every date and cluster must have one row, which counts some VM."""
    return _audit_rollup(daily, tables.CLUSTER_DAILY_METRICS)


def audit_cluster_months(monthly: DataFrame) -> Audit:
    """Like the days, and a month must be named by its first day."""
    return _audit_rollup(
        monthly,
        tables.CLUSTER_MONTHLY_METRICS,
        first_of_month=offending("dayofmonth(month) != 1"),
    )


def check_months_against_days(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """The monthly rollup must be what the daily one gives."""
    disagreeing = differences(
        monthly, cluster_monthly(daily), tables.CLUSTER_MONTHLY_METRICS.order
    )
    return tally(
        disagreeing,
        tables.CLUSTER_MONTHLY_METRICS.name,
        {"agrees_with_daily": F.count("*")},
    )


def audit_inventory(inventory: DataFrame) -> Audit:
    """One check per kind of problem, so that a report says what is wrong and how often."""
    table = tables.CAPACITY_INVENTORY
    problems = {
        problem: offending(f"problem = '{problem}'") for problem in INVENTORY_PROBLEMS
    }
    return Audit(
        in_groups(inventory, table),
        table.name,
        {"one_row_per_cluster": offending(_IS_REPEAT), **problems},
    )


def check_some_cluster_changes(usage: DataFrame, table_name: str) -> DataFrame:
    """If no cluster's use ever moves, the feed is more likely stuck than the storage idle."""
    moves = usage.groupBy("cluster_name").agg(
        F.expr("min(used_capacity_tb) < max(used_capacity_tb) AS moves")
    )
    return tally(moves, table_name, {"some_cluster_changes": unless_some("moves")})


def audit_daily_usage(daily: DataFrame) -> Audit:
    """Every cluster needs a known and plausible start, its use may not fall below zero, and some use must move."""
    table = tables.CLUSTER_CAPACITY_DAILY
    least, most = (
        f"{fraction}d * usable_capacity_tb" for fraction in STARTING_FRACTION_RANGE
    )
    clusters = in_groups(
        daily,
        table,
        ["cluster_name"],
        low="min(used_capacity_tb)",
        high="max(used_capacity_tb)",
    )
    by_date = Window.partitionBy("cluster_name").orderBy("date")
    days = clusters.withColumn(
        "repeats_date", F.row_number().over(by_date) > F.rank().over(by_date)
    )
    return Audit(
        days,
        table.name,
        {
            "unique_keys": offending("repeats_date"),
            "capacity_known": unpopulated("starting_used_tb"),
            "start_in_range": offending(
                f"starting_used_tb NOT BETWEEN {least} AND {most}"
            ),
            "valid_tier": offending(
                ~F.col("starting_utilization_tier").isin([tier.label for tier in TIERS])
            ),
            "used_not_negative": offending("used_capacity_tb < 0"),
            "some_cluster_changes": unless_some("low < high"),
        },
    )


def audit_monthly_usage(monthly: DataFrame) -> Audit:
    """Every month and cluster must have one row."""
    table = tables.CLUSTER_CAPACITY_MONTHLY
    return Audit(
        in_groups(monthly, table), table.name, {"unique_keys": offending(_IS_REPEAT)}
    )


def audit_backtest(series: DataFrame, backtest: DataFrame) -> Audit:
    """Every cluster of `series` must be tested and have exactly one winner."""
    table = tables.MODEL_BACKTEST_RESULTS
    figures = {"models": "count_if(is_row)", "winners": "count_if(selected_model_flag)"}
    return Audit(
        in_groups(
            backtest.select(*table.columns), table, ["cluster_name"], series, **figures
        ),
        table.name,
        {
            "every_cluster_tested": offending("is_first AND models = 0"),
            "one_selected_model": offending("is_first AND winners != 1"),
        },
    )


def audit_forecast(backtest: DataFrame, forecast: DataFrame, policy: Policy) -> Audit:
    """Every tested cluster must have a row for each day up to the horizon."""
    table = tables.FORECAST_RESULTS
    clusters = in_groups(
        forecast, table, ["cluster_name"], backtest, days="count_if(is_row)"
    )
    return Audit(
        clusters,
        table.name,
        {"full_horizon": offending(f"is_first AND days != {policy.horizon_days}")},
    )


def audit_risk(risk: DataFrame) -> Audit:
    """Every cluster must have one row, with a valid level and an action."""
    table = tables.CAPACITY_RISK_SUMMARY
    absent = {name: F.lit(None) for name in table.columns if name not in risk.columns}
    return Audit(
        in_groups(risk.withColumns(absent), table),
        table.name,
        {
            "all_columns": F.lit(len(absent)),
            "one_row_per_cluster": offending(_IS_REPEAT),
            "valid_level": outside("risk_level", RISK_ACTIONS),
            "action_present": unpopulated("recommended_action"),
        },
    )
