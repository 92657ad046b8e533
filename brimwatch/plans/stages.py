"""Pipeline stages, from raw traces to risk levels.

Each stage computes its result once, then validates, publishes and returns it. The standalone jobs and the
full pipeline share these functions and differ only in where the inputs come from.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.operators import (
    capacity,
    forecasting,
    inventory,
    placement,
    profiling,
    risk,
    rollups,
    stage_checks,
    traces,
    workload,
)
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import Policy
from brimwatch.session import checkpoint, run_with_metrics
from brimwatch.sources.buckets import BucketedTable, choose_bucket_count
from brimwatch.sources.deliveries import Delivery

REJECTED_DIR = "_rejected"


def profile_delivery(run: PipelineRun, delivery: Delivery) -> DataFrame:
    """Profile the first few trace files. The results are published even if the delivery fails validation."""
    first_files = delivery.leading(run.policy.profile_files)
    raw_profiles = profiling.profile_files(
        first_files.catalog, first_files.lines(), run.policy
    )
    with run.gate("profile") as gate:
        write_counts = partial(gate.draft.write, tables.RAW_FILE_COUNTS)
        _, metrics = run_with_metrics(
            traces.count_files(delivery.catalog),
            write_counts,
            total=F.max("file_count"),
        )
        profiles = gate.checkpoint(
            stage_checks.audit_profiles(raw_profiles, run.policy)
        ).withColumns(
            {
                "total_trace_files": F.lit(metrics["total"]).cast("long"),
                "passed": F.lit(not gate.verdict.blocking),
            }
        )
        # The limit drops no rows; it only lets Spark sort them in a single task.
        gate.write(
            {
                tables.RAW_DATA_PROFILE: profiles.orderBy("source_file").limit(
                    run.policy.profile_files
                )
            }
        )
        run.store(gate.verdict, gate.draft)
    run.enforce(gate.verdict)
    return profiles


def _configure_sample_table(run: PipelineRun, delivery: Delivery) -> tables.Table:
    """Return the sample table definition with its partition columns and a bucket count sized for this delivery."""
    bucket_bytes = run.policy.sample_bucket_bytes
    num_buckets = bucket_bytes and choose_bucket_count(
        run.spark, delivery.text_bytes, bucket_bytes
    )
    return replace(
        tables.VM_METRICS_CLEANED,
        partitions=run.policy.sample_partitions,
        buckets=num_buckets,
    )


def ingest(
    run: PipelineRun, delivery: Delivery, despite_failures: bool = False
) -> DataFrame:
    """Parse a profiled delivery and publish its samples if they pass validation. Always publish the error summary.

    The raw text is read once, and the samples are written once, in their final layout. The checks need only their
    file names and the annotations on anomalous lines. Publishing the samples is just a rename.

    With `despite_failures` in non-strict mode, samples are published even if validation fails. Otherwise, rejected
    samples are returned from `_rejected`, or discarded in strict mode.
    """
    run.output.require(tables.RAW_DATA_PROFILE)
    table = _configure_sample_table(run, delivery)
    preview_rows = run.policy.preview_rows
    with run.gate("ingest") as gate:
        lines = traces.with_line_annotations(delivery.parsed_for(table), preview_rows)
        annotations = gate.draft.write_with_notes(
            table, lines, F.expr(traces.IS_ACCEPTED)
        )
        outcomes = traces.build_line_outcomes(gate.draft.read(table), annotations)
        summary = traces.compute_file_statistics(delivery.catalog, outcomes).select(
            *tables.INGESTION_ERROR_SUMMARY.columns
        )
        preview = delivery.renumbered(
            traces.get_first_samples(
                traces.get_annotated_samples(annotations), preview_rows
            ),
            annotations,
        )
        audit = stage_checks.audit_ingestion(summary, run.policy)
        gate.write(
            {tables.INGESTION_ERROR_SUMMARY: audit, tables.VM_METRICS_SAMPLE: preview}
        )

        is_rejected = gate.verdict.blocking and (
            run.policy.strict or not despite_failures
        )
        if is_rejected:
            gate.draft.withhold(table)
            gate.draft.withhold(tables.VM_METRICS_SAMPLE)
        run.store(gate.verdict, gate.draft)
        run.enforce(gate.verdict)
        output_folder = (
            gate.draft.set_aside(table, f"{run.output.root}/{REJECTED_DIR}")
            if is_rejected
            else run.output
        )
    return output_folder.read(table)


def aggregate_vm_days_by_bucket(
    samples: DataFrame, buckets: BucketedTable, sample_counts: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate bucketed `samples` to the same result as `compute_vm_daily_metrics`, avoiding a shuffle.

    Only buckets containing a skewed VM are too large for one task. Their files are read as an unbucketed table.
    """
    in_skewed_bucket = buckets.files_with(
        sample_counts.filter(F.col("count") > policy.max_group_values)
    )
    if in_skewed_bucket is None:
        return workload.aggregate_prepartitioned_vm_days(buckets.rows, policy)
    unskewed_days = workload.aggregate_prepartitioned_vm_days(
        buckets.rows.filter(~in_skewed_bucket), policy
    )
    return unskewed_days.unionByName(
        workload.compute_vm_daily_metrics(
            samples.filter(in_skewed_bucket), policy=policy, census=sample_counts
        )
    )


def summarize_vms(
    run: PipelineRun, samples: DataFrame, buckets: BucketedTable | None = None
) -> DataFrame:
    """Aggregate samples to VM-days and quarantine samples with a negative disk rate.

    If `buckets` provides the same samples bucketed by VM, they are aggregated without a shuffle.
    """
    with run.gate("vm_days") as gate:
        sample_counts = gate.checkpoint(
            stage_checks.audit_sample_counts(workload.count_samples_by_vm(samples))
        )
        if buckets is None:
            vm_days = checkpoint(
                workload.compute_vm_daily_metrics(
                    samples, policy=run.policy, census=sample_counts
                )
            )
        else:
            vm_days = checkpoint(
                aggregate_vm_days_by_bucket(samples, buckets, sample_counts, run.policy)
            )
        gate.write(
            {
                tables.VM_DAILY_METRICS: stage_checks.audit_vm_days(vm_days),
                tables.QUARANTINED_SAMPLES: samples.filter(
                    workload.HAS_NEGATIVE_DISK_RATE
                ),
            }
        )
        gate.publish()
    return vm_days


def assign_clusters(run: PipelineRun, vms: DataFrame) -> DataFrame:
    """Assign VMs to clusters and quarantine invalid ones. `vms` can be any table with `vm_id` and `trace_type`."""
    vm_roster = checkpoint(placement.build_vm_roster(vms))
    with run.gate("assignment") as gate:
        mapping = gate.checkpoint(
            stage_checks.audit_labels(placement.assign_clusters(vm_roster, run.policy))
        )
        results = {
            tables.VM_CLUSTER_MAPPING: mapping,
            tables.QUARANTINED_VMS: vm_roster.filter("reason IS NOT NULL"),
        }
        gate.write(results, stage_checks.check_mapping(vm_roster, mapping))
        gate.publish()
    return mapping


def roll_up_clusters(
    run: PipelineRun, vm_days: DataFrame, placements: DataFrame, specs: DataFrame
) -> DataFrame:
    """Roll up VM-days to daily and monthly cluster metrics, and quarantine VM-days with no matching cluster."""
    with run.gate("cluster_rollups") as gate:
        enriched_days = gate.checkpoint(
            stage_checks.audit_placement(placement.with_placement(vm_days, placements))
        )
        daily = placement.with_cluster_attributes(
            rollups.aggregate_cluster_daily(enriched_days.filter("reason IS NULL")),
            specs,
        )
        gate.write(
            {
                tables.CLUSTER_DAILY_METRICS: stage_checks.audit_cluster_days(daily),
                tables.QUARANTINED_VM_DAYS: enriched_days.filter("reason IS NOT NULL"),
            }
        )
        daily = gate.draft.read(tables.CLUSTER_DAILY_METRICS)
        gate.write(
            {
                tables.CLUSTER_MONTHLY_METRICS: stage_checks.audit_cluster_months(
                    rollups.aggregate_cluster_monthly(daily)
                )
            }
        )
        gate.check(
            stage_checks.check_monthly_matches_daily(
                daily, gate.draft.read(tables.CLUSTER_MONTHLY_METRICS)
            )
        )
        gate.publish()
    return run.output.read(tables.CLUSTER_DAILY_METRICS)


def take_inventory(
    run: PipelineRun, placements: DataFrame, specs: DataFrame
) -> DataFrame:
    """Build the capacity inventory of clusters that host VMs. The returned rows also include any validation issue."""
    clusters = inventory.build_capacity_inventory(placements, specs, run.policy)
    with run.gate("inventory") as gate:
        gate.write({tables.CAPACITY_INVENTORY: stage_checks.audit_inventory(clusters)})
        gate.publish()
    return clusters


def estimate_usage(
    run: PipelineRun, cluster_days: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Estimate daily and monthly used capacity from the daily write load."""
    with run.gate("usage") as gate:
        daily = capacity.estimate_daily_usage(cluster_days, capacities, run.policy)
        gate.write(
            {tables.CLUSTER_CAPACITY_DAILY: stage_checks.audit_daily_usage(daily)}
        )
        monthly = capacity.aggregate_monthly_usage(
            gate.draft.read(tables.CLUSTER_CAPACITY_DAILY)
        )
        gate.write(
            {tables.CLUSTER_CAPACITY_MONTHLY: stage_checks.audit_monthly_usage(monthly)}
        )
        gate.publish()
    return run.output.read(tables.CLUSTER_CAPACITY_DAILY)


def backtest(run: PipelineRun, history: DataFrame) -> DataFrame:
    """Backtest the candidate models without producing a forecast."""
    series = checkpoint(forecasting.build_capacity_series(history))
    model_scores = forecasting.backtest(series, "cluster_name", run.policy)
    backtest_results = checkpoint(
        model_scores.select("cluster_name", *forecasting.SCORECARD_COLUMNS)
    )
    with run.gate("backtest") as gate:
        gate.write(
            {
                tables.MODEL_BACKTEST_RESULTS: stage_checks.audit_backtest(
                    series, backtest_results
                )
            }
        )
        gate.publish()
    return backtest_results


def forecast(run: PipelineRun, history: DataFrame) -> DataFrame:
    """Backtest the candidate models and forecast each cluster with its best model."""
    series = checkpoint(forecasting.build_capacity_series(history))
    backtest_results = checkpoint(
        forecasting.backtest_and_refit(series, "cluster_name", run.policy)
    )
    daily_forecast = forecasting.build_daily_forecast(backtest_results, run.policy)
    with run.gate("forecast") as gate:
        gate.write(
            {
                tables.MODEL_BACKTEST_RESULTS: stage_checks.audit_backtest(
                    series, backtest_results
                ),
                tables.FORECAST_RESULTS: stage_checks.audit_forecast(
                    backtest_results, daily_forecast, run.policy
                ),
            }
        )
        gate.publish()
    return run.output.read(tables.FORECAST_RESULTS)


def score_risk(
    run: PipelineRun, history: DataFrame, forecast: DataFrame, specs: DataFrame
) -> DataFrame:
    """Assign each cluster a risk level and recommended action, given any forecast of its used capacity."""
    outlook = placement.with_cluster_attributes(
        risk.build_cluster_outlook(history, forecast, run.policy), specs
    )
    with run.gate("risk") as gate:
        gate.write(
            {
                tables.CAPACITY_RISK_SUMMARY: stage_checks.audit_risk(
                    risk.with_risk(outlook, run.policy)
                )
            }
        )
        gate.publish()
    return run.output.read(tables.CAPACITY_RISK_SUMMARY)
