"""Data quality check suites for the input tables, and the quality gate that releases passing tables."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.errors import QualityError
from brimwatch.operators import checks, stage_checks
from brimwatch.operators.checks import union_results, count_violations, evaluate_checks
from brimwatch.operators.placement import HAS_CLUSTER_NAME
from brimwatch.operators.traces import build_trace_catalog
from brimwatch.operators.workload import HAS_MEMORY_ANOMALY
from brimwatch.plans.inputs import Inputs
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint, run_concurrently
from brimwatch.sources.folders import OutputFolder
from brimwatch.tables import (
    ALLOWED_LABELS,
    CAPACITY_READINGS,
    CLUSTER_SPECS,
    DEMAND_PLANS,
    TRACE_FILES,
    VM_PLACEMENTS,
    VM_SAMPLES,
    Table,
)
from brimwatch.vocabulary import (
    CLUSTER_ATTRIBUTES,
    INVENTORY_RANGES,
    STARTING_FRACTION_RANGE,
    UNKNOWN,
)

QUALITY_REPORT = Table(
    "quality_report",
    "table_name string, suite string, check_name string, violations bigint, passed boolean, blocks boolean",
    order=("table_name", "suite", "check_name"),
    file_format="csv",
)
RELEASED_TABLES = Table("released_tables", "table_name string", file_format="csv")

_REQUIRED_COLUMNS = {
    VM_SAMPLES: ("vm_id", "trace_type", "disk_write_kbps"),
    VM_PLACEMENTS: ("vm_id", "trace_type", "cluster_name"),
    CLUSTER_SPECS: (
        *CLUSTER_ATTRIBUTES,
        "inventory_type",
        "raw_capacity_tb",
        "usable_ratio",
        "starting_fraction",
    ),
    CAPACITY_READINGS: ("used_capacity_tb", "usable_capacity_tb"),
    DEMAND_PLANS: ("planned_used_tb",),
}
_UNIQUE_KEYS = {
    VM_SAMPLES: {"id": ["sample_id"], "vm_time": ["vm_id", "sample_time"]},
    VM_PLACEMENTS: {"vm": ["vm_id"]},
    CLUSTER_SPECS: {"cluster": ["cluster_name"]},
    CAPACITY_READINGS: {
        "id": ["reading_id"],
        "cluster_day": ["cluster_name", "reading_date"],
    },
    DEMAND_PLANS: {"cluster_day": ["cluster_name", "plan_date"]},
}
_SPEC_RANGES = {**INVENTORY_RANGES, "starting_fraction": STARTING_FRACTION_RANGE}
_OUT_OF_RANGE_CONDITIONS = {
    VM_SAMPLES: {
        "negative_read": "disk_read_kbps < 0",
        "negative_write": "disk_write_kbps < 0",
        "memory_utilization": HAS_MEMORY_ANOMALY,
    },
    CLUSTER_SPECS: {
        "usable_ratio": "usable_ratio < 0 OR usable_ratio >= 1",
        **{
            name: f"{name} NOT BETWEEN {low} AND {high}"
            for name, (low, high) in _SPEC_RANGES.items()
        },
    },
    CAPACITY_READINGS: {
        "negative_used": "used_capacity_tb < 0",
        "used_above_usable": "used_capacity_tb > usable_capacity_tb",
    },
}
_LABEL_COLUMNS = {
    VM_SAMPLES: ("trace_type",),
    VM_PLACEMENTS: ("trace_type",),
    CLUSTER_SPECS: (*CLUSTER_ATTRIBUTES, "inventory_type"),
}

# Table -> check name -> aggregate expression that counts violations.
_RowChecks = Mapping[Table, Mapping[str, Column]]


def _build_missing_value_checks() -> _RowChecks:
    def count_missing(column: str) -> Column:
        placeholder_clause = (
            f" OR {column} = '{UNKNOWN}'" if column == "trace_type" else ""
        )
        return count_violations(checks.is_unpopulated(column) + placeholder_clause)

    return {
        table: {name: count_missing(name) for name in columns}
        for table, columns in _REQUIRED_COLUMNS.items()
    }


def _build_range_checks() -> _RowChecks:
    return {
        table: {name: count_violations(sql) for name, sql in rules.items()}
        for table, rules in _OUT_OF_RANGE_CONDITIONS.items()
    }


def _evaluate_row_checks(inputs: Inputs, **suites: _RowChecks) -> DataFrame:
    """Evaluate row-level check suites in a single scan per table, tagging each result with its `suite`."""
    checks_by_table = defaultdict(dict)
    for suite, row_checks in suites.items():
        for table, agg_exprs in row_checks.items():
            checks_by_table[table] |= {
                f"{suite}:{name}": expr for name, expr in agg_exprs.items()
            }
    results_df = union_results(
        evaluate_checks(inputs[table], table.name, agg_exprs)
        for table, agg_exprs in checks_by_table.items()
    )
    name_parts = F.split("check_name", ":")
    return results_df.withColumns({"suite": name_parts[0], "check_name": name_parts[1]})


def _count_samples_by_vm_and_type(inputs: Inputs) -> DataFrame:
    """Count samples per VM and trace type. Several suites need only this aggregate, not the raw samples."""
    return inputs.samples.groupBy("vm_id", "trace_type").count()


def check_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN or empty values in each required column. An unknown trace type counts as empty."""
    return _evaluate_row_checks(
        Inputs(spark, data_dir), check_populated=_build_missing_value_checks()
    ).drop("suite")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows (beyond the first) and duplicated key values for each unique key of the input tables."""
    inputs = Inputs(spark, data_dir)
    return union_results(
        checks.check_unique_key(inputs[table], table.name, check_name, key_columns)
        for table, keys in _UNIQUE_KEYS.items()
        for check_name, key_columns in keys.items()
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with an out-of-range value for each rule. Missing values are not violations."""
    return _evaluate_row_checks(
        Inputs(spark, data_dir), check_ranges=_build_range_checks()
    ).drop("suite")


def check_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each label column, count rows with a label not in `allowed_labels` and list those labels (often typos)."""
    inputs = Inputs(spark, data_dir)
    return _check_labels(inputs, _count_samples_by_vm_and_type(inputs))


def _check_labels(inputs: Inputs, sampled_types: DataFrame) -> DataFrame:
    def get_rows_with_counts(table: Table) -> DataFrame:
        return (
            sampled_types
            if table == VM_SAMPLES
            else inputs[table].withColumn("count", F.lit(1))
        )

    return union_results(
        checks.allowed_labels(
            get_rows_with_counts(table), table.name, columns, inputs[ALLOWED_LABELS]
        )
        for table, columns in _LABEL_COLUMNS.items()
    )


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that violate each functional dependency, such as a VM assigned to two clusters."""
    inputs = Inputs(spark, data_dir)
    return _check_dependencies(inputs, _count_samples_by_vm_and_type(inputs))


def _check_dependencies(inputs: Inputs, sampled_types: DataFrame) -> DataFrame:
    sample_range_df = checks.get_value_range(sampled_types, "vm_id", "trace_type")
    value_ranges = [
        (
            TRACE_FILES,
            "one_file_per_vm",
            checks.get_value_range(
                build_trace_catalog(inputs[TRACE_FILES]), "vm_id", "source_file"
            ),
        ),
        (VM_SAMPLES, "one_type_per_vm", sample_range_df),
        (
            VM_PLACEMENTS,
            "one_cluster_per_vm",
            checks.get_value_range(inputs.placements, "vm_id", "cluster_name"),
        ),
        (
            VM_PLACEMENTS,
            "one_type_per_cluster",
            checks.get_value_range(inputs.placements, "cluster_name", "trace_type"),
        ),
    ]
    placement_range_df = checks.get_value_range(
        inputs.placements, "vm_id", "trace_type"
    )
    combined_range_df = (
        sample_range_df.alias("s")
        .join(placement_range_df.alias("r"), "vm_id")
        .selectExpr(
            "least(s.least, r.least) AS least",
            "greatest(s.greatest, r.greatest) AS greatest",
        )
    )
    value_ranges.append((VM_PLACEMENTS, "type_matches_samples", combined_range_df))
    return union_results(
        evaluate_checks(df, table.name, {name: count_violations("least != greatest")})
        for table, name, df in value_ranges
    )


def check_cardinality(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count single-VM clusters, short histories and demand plans whose length differs from the horizon.

    Also report a failure if there are no samples or if used capacity is constant for every cluster.
    """
    inputs = Inputs(spark, data_dir)
    return _check_cardinality(inputs, inputs.samples, policy)


def _check_cardinality(inputs: Inputs, sampled: DataFrame, policy: Policy) -> DataFrame:
    history_counts_df = (
        inputs.readings.select("cluster_name", "reading_date")
        .distinct()
        .groupBy("cluster_name")
        .count()
    )
    plan_counts_df = inputs[DEMAND_PLANS].groupBy("cluster_name").count()
    return union_results(
        [
            evaluate_checks(
                sampled, VM_SAMPLES.name, {"has_rows": checks.require_any_row()}
            ),
            stage_checks.check_cluster_sizes(inputs.placements, VM_PLACEMENTS.name),
            evaluate_checks(
                history_counts_df,
                CAPACITY_READINGS.name,
                {"thirty_days": count_violations(f"count < {policy.min_history}")},
            ),
            stage_checks.check_usage_varies(inputs.readings, CAPACITY_READINGS.name),
            evaluate_checks(
                plan_counts_df,
                DEMAND_PLANS.name,
                {"full_horizon": count_violations(f"count != {policy.horizon_days}")},
            ),
        ]
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run all six check suites and return a pass/fail summary for each input table.

    All results are written to `quality_report`, and tables with no blocking failures are listed in
    `released_tables`. In strict mode, any blocking failures are then raised in a single `QualityError`.
    """
    inputs = Inputs(spark, data_dir)
    sample_counts_df = checkpoint(_count_samples_by_vm_and_type(inputs))
    table_level_suites = {
        "check_unique_keys": partial(check_unique_keys, spark, data_dir),
        "check_labels": partial(_check_labels, inputs, sample_counts_df),
        "check_dependencies": partial(_check_dependencies, inputs, sample_counts_df),
        "check_cardinality": partial(
            _check_cardinality, inputs, sample_counts_df, policy
        ),
    }

    def run_row_checks() -> DataFrame:
        return checkpoint(
            _evaluate_row_checks(
                inputs,
                check_populated=_build_missing_value_checks(),
                check_ranges=_build_range_checks(),
            )
        )

    def run_suite(name: str) -> DataFrame:
        return checkpoint(
            table_level_suites[name]()
            .withColumn("suite", F.lit(name))
            .drop("bad_labels")
        )

    results = run_concurrently(
        spark,
        [run_row_checks, *(partial(run_suite, name) for name in table_level_suites)],
    )
    report_df = union_results(results).withColumns(
        {
            "blocks": ~F.col("passed")
            & ~F.col("check_name").isin(list(policy.advisory_checks)),
            "failure": F.expr("if(passed, NULL, concat(suite, ':', check_name))"),
        }
    )
    summary_df = report_df.groupBy("table_name").agg(
        F.expr("count(*) AS checks_run"),
        F.expr("count(failure) AS checks_failed"),
        F.expr("count_if(blocks) AS blocking_failures"),
        F.expr("array_join(sort_array(collect_list(failure)), ', ') AS failures"),
        F.expr("NOT bool_or(blocks) AS passed"),
    )
    OutputFolder(spark, output_dir).write_all(
        {QUALITY_REPORT: report_df, RELEASED_TABLES: summary_df.filter("passed")}
    )
    if policy.strict and (blocking_failures := report_df.filter("blocks").collect()):
        raise QualityError(
            "quality gate",
            sorted(f"{row.table_name} {row.failure}" for row in blocking_failures),
        )
    return summary_df


def missing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters missing from the specs, readings or demand plans, with one row per cluster and table.

    These clusters are scored only partially or not at all.
    """
    inputs = Inputs(spark, data_dir)
    required_tables = (CLUSTER_SPECS, CAPACITY_READINGS, DEMAND_PLANS)
    dfs_by_table = {
        table.name: inputs[table].filter(HAS_CLUSTER_NAME)
        for table in (VM_PLACEMENTS, *required_tables)
    }
    return (
        checks.count_keys_by_table(dfs_by_table, ["cluster_name"])
        .unpivot(
            ["cluster_name", VM_PLACEMENTS.name],
            [table.name for table in required_tables],
            "missing_from",
            "row_count",
        )
        .filter("row_count = 0")
        .selectExpr(
            "cluster_name", "missing_from", f"{VM_PLACEMENTS.name} > 0 AS hosts_vms"
        )
    )


def placement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (VM, trace type) pairs found only in the samples or only in the placements.

    The former indicate missing placement records; the latter are mostly decommissioned VMs.
    """
    inputs = Inputs(spark, data_dir)
    key_columns = ["vm_id", "trace_type"]
    samples_table = VM_SAMPLES.name
    placements_table = VM_PLACEMENTS.name
    return (
        checks.count_keys_by_table(
            {samples_table: inputs.samples, placements_table: inputs.placements},
            key_columns,
        )
        .filter(f"{samples_table} = 0 OR {placements_table} = 0")
        .selectExpr(
            *key_columns,
            f"if({samples_table} > 0, '{samples_table}', '{placements_table}') AS only_in",
            f"{samples_table} + {placements_table} AS row_count",
        )
    )
