"""Compare each job that can be expressed in SQL with its reference query, run in DuckDB."""

import pytest

from brimwatch.operators import skew
from brimwatch.plans import (
    capacity,
    capacity_sql,
    clusters,
    clusters_sql,
    dashboards,
    dashboards_sql,
    forecasting,
    forecasting_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    inputs_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    risk,
    risk_sql,
    workload,
    workload_sql,
)
from brimwatch.policy import Policy
from brimwatch.streaming import readings, readings_sql, samples, samples_sql
from tests.support import assert_same_rows, collect_dicts, run_sql, settings

SQL_SPECIFICATIONS = {
    ingestion.trace_file_catalog: ingestion_sql.TRACE_FILE_CATALOG,
    ingestion.trace_file_counts: ingestion_sql.TRACE_FILE_COUNTS,
    ingestion.profile_raw_traces: ingestion_sql.DELIVERY_PROFILE,
    ingestion.profile_every_trace: ingestion_sql.FILE_PROFILES,
    ingestion.trace_format_summary: ingestion_sql.FORMAT_SUMMARY,
    ingestion.classify_trace_lines: ingestion_sql.CLASSIFIED_LINES,
    ingestion.ingest_traces: ingestion_sql.INGESTED_SAMPLES,
    ingestion.ingest_error_summary: ingestion_sql.ERROR_SUMMARY,
    ingestion.ingest_summary: ingestion_sql.INGESTION_TOTALS,
    ingestion.sample_preview: ingestion_sql.SAMPLE_PREVIEW,
    workload.workload_features: workload_sql.SAMPLE_FEATURES,
    workload.build_vm_daily_metrics: workload_sql.VM_DAYS,
    workload.vm_daily_cpu_network: workload_sql.VM_DAILY_CPU_NETWORK,
    workload.feature_summary: workload_sql.FEATURE_SUMMARY,
    workload.spike_episodes: workload_sql.SPIKE_EPISODES,
    workload.vm_reporting_coverage: workload_sql.REPORTING_COVERAGE,
    clusters.cluster_peak_load: clusters_sql.CLUSTER_PEAKS,
    clusters.hourly_load_profile: clusters_sql.CLUSTER_HOURS,
    clusters.assign_vm_clusters: clusters_sql.ASSIGNED_CLUSTERS,
    clusters.placement_distribution: clusters_sql.PLACEMENT_DISTRIBUTION,
    clusters.unplaced_vms: clusters_sql.UNPLACED_VMS,
    clusters.build_cluster_daily_metrics: clusters_sql.CLUSTER_DAYS,
    clusters.cluster_monthly_metrics: clusters_sql.CLUSTER_MONTHS,
    clusters.cluster_metrics_summary: clusters_sql.ROLLUP_SUMMARY,
    capacity.build_capacity_inventory: capacity_sql.INVENTORY,
    capacity.utilization_tier_quotas: capacity_sql.TIER_QUOTAS,
    capacity.estimate_capacity_usage: capacity_sql.DAILY_USAGE,
    capacity.cluster_capacity_monthly: capacity_sql.MONTHLY_USAGE,
    capacity.retention_scenarios: capacity_sql.RETENTION_SCENARIOS,
    capacity.fit_retention_factor: capacity_sql.FITTED_RETENTION,
    capacity.estimate_vs_measured: capacity_sql.ESTIMATE_ERRORS,
    forecasting.history_coverage: forecasting_sql.HISTORY_COVERAGE,
    forecasting.baseline_backtest: forecasting_sql.BASELINE_ERRORS,
    risk.score_capacity_risk: risk_sql.RISK_SUMMARY,
    risk.fast_growing_clusters: risk_sql.RECENT_GROWTH,
    risk.planning_windows: risk_sql.PLANNING_WINDOWS,
    risk.datacenter_outlook: risk_sql.DATACENTER_OUTLOOK,
    risk.decommission_plan: risk_sql.RETIREMENTS,
    risk.expansion_sizing: risk_sql.EXPANSION_SIZES,
    dashboards.portfolio_kpis: dashboards_sql.PORTFOLIO_KPIS,
    dashboards.risk_distribution: dashboards_sql.RISK_DISTRIBUTION,
    dashboards.risk_ranking: dashboards_sql.RISK_RANKING,
    dashboards.slice_portfolio: dashboards_sql.PORTFOLIO_SLICES,
    dashboards.breach_detail: risk_sql.PLANNED_DAYS,
    dashboards.utilization_timeline: dashboards_sql.UTILIZATION_TIMELINE,
    dashboards.free_capacity_by_month: dashboards_sql.MONTHLY_FREE_CAPACITY,
    dashboards.workload_trend: dashboards_sql.WORKLOAD_TREND,
    dashboards.workload_matrix: dashboards_sql.WORKLOAD_MATRIX,
    dashboards.pressure_vs_utilization: dashboards_sql.PRESSURE_VS_UTILIZATION,
    dashboards.top_writers: dashboards_sql.TOP_WRITERS,
    dashboards.inventory_view: dashboards_sql.INVENTORY_VIEW,
    quality.check_populated: quality_sql.MISSING_VALUES,
    quality.check_unique_keys: quality_sql.DUPLICATE_KEYS,
    quality.check_ranges: quality_sql.RANGE_VIOLATIONS,
    quality.check_labels: quality_sql.INVALID_LABELS,
    quality.check_dependencies: quality_sql.DEPENDENCY_VIOLATIONS,
    quality.check_cardinality: quality_sql.CARDINALITY_VIOLATIONS,
    quality.quality_gate: quality_sql.TABLE_CHECK_SUMMARY,
    quality.missing_clusters: quality_sql.MISSING_CLUSTERS,
    quality.placement_diff: quality_sql.PLACEMENT_DIFFERENCES,
    reports.normalize_report_files: reports_sql.NORMALIZED_REPORTS,
    reports.capacity_year_over_year: reports_sql.YEARLY_GROWTH,
    reports.check_report_schemas: reports_sql.SCHEMA_FINDINGS,
    reports.check_report_dates: reports_sql.DATE_FINDINGS,
    incremental.ingest_new_files: incremental_sql.FINAL_LEDGER,
    incremental.append_to_sample_store: incremental_sql.SAMPLE_STORE_CONTENTS,
    incremental.merge_capacity_readings: inputs_sql.LATEST_REPORTS,
    incremental.upsert_vm_daily_metrics: workload_sql.VM_DAYS_WITH_ARRIVAL,
    samples.stream_ingest_traces: ingestion_sql.NUMBERED_SAMPLES,
    samples.stream_dedupe_samples: samples_sql.UNIQUE_SAMPLES,
    samples.stream_vm_daily_load: samples_sql.VM_DAILY_LOAD,
    samples.stream_cluster_growth: samples_sql.CLUSTER_GROWTH,
    samples.stream_spike_alerts: samples_sql.SPIKE_ALERTS,
    readings.stream_threshold_alerts: readings_sql.THRESHOLD_ALERTS,
}


def _name(job):
    return job.__name__


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["fleet", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_SPECIFICATIONS, ids=_name)
def test_job_matches_sql_specification(spark, folders, job, tables):
    assert_same_rows(
        collect_dicts(job(spark, folders[tables])),
        run_sql(folders[tables], SQL_SPECIFICATIONS[job]),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job",
    [
        workload.workload_features,
        workload.build_vm_daily_metrics,
        workload.feature_summary,
        workload.spike_episodes,
        risk.fast_growing_clusters,
        samples.stream_spike_alerts,
    ],
    ids=_name,
)
def test_job_matches_sql_when_large_groups_are_split(spark, awkward, job):
    limit = 5 if job is risk.fast_growing_clusters else 70
    result = job(
        spark, awkward, policy=Policy(max_group_rows=limit, max_group_values=limit)
    )
    assert_same_rows(collect_dicts(result), run_sql(awkward, SQL_SPECIFICATIONS[job]))


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.side_by_side
@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("job", "options"),
    [
        (ingestion.trace_file_catalog, {}),
        (ingestion.ingest_traces, {}),
        (incremental.append_to_sample_store, {}),
        (clusters.placement_distribution, {}),
        (reports.normalize_report_files, {}),
        (workload.workload_features, {"policy": Policy(max_group_rows=70)}),
        (
            incremental.upsert_vm_daily_metrics,
            {"policy": Policy(max_group_rows=70), "batches": 2},
        ),
        (samples.stream_spike_alerts, {"policy": Policy(max_group_rows=70)}),
    ],
)
def test_job_matches_sql_with_broadcast_joins_disabled(spark, awkward, job, options):
    assert_same_rows(
        collect_dicts(job(spark, awkward, **options)),
        run_sql(awkward, SQL_SPECIFICATIONS[job]),
    )
