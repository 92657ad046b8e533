"""Jobs that profile and parse a delivery. `data_dir` contains either its two tables or the raw trace files."""

from pyspark.sql import DataFrame, SparkSession

from brimwatch import tables
from brimwatch.operators import profiling, traces
from brimwatch.plans import stages
from brimwatch.plans.run import PipelineRun
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.session import checkpoint
from brimwatch.sources.deliveries import list_delivery, open_delivery
from brimwatch.sources.folders import OutputFolder


def trace_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trace file with its path metadata and line count.

    A `files_with_vm_id` above 1 indicates that multiple files map to the same VM.
    """
    delivery = open_delivery(spark, data_dir)
    return traces.describe_files(delivery.catalog, delivery.lines())


def trace_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trace files per trace type, per month directory and in total.

    Only the file listing is needed, so this is the fastest way to check whether a delivery is complete.
    """
    return traces.count_files(
        traces.build_trace_catalog(list_delivery(spark, data_dir))
    )


def profile_raw_traces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Profile the leading lines of the first few trace files before ingestion, returning one row per file.

    `passed` is the overall result for these files. Results and failure reasons are stored regardless of the outcome.
    """
    profiles = stages.profile_delivery(
        PipelineRun(spark, output_dir, policy), open_delivery(spark, data_dir)
    )
    return profiles.select(
        "source_file", *profiling.PROFILE_COLUMNS, "total_trace_files", "passed"
    )


def profile_every_trace(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the `profile_raw_traces` checks on every trace file, with a pass/fail result per file.

    Use this when the first files pass profiling but ingestion still rejects many lines.
    """
    delivery = open_delivery(spark, data_dir)
    profiles = profiling.profile_files(delivery.catalog, delivery.lines(), policy)
    return profiles.select("source_file", *profiling.PROFILE_COLUMNS, "passed")


def trace_format_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize a delivery's file formats by quoting, header, field count and time unit.

    Each row includes an example file, the file count and the number of files that fail profiling.
    """
    return profiling.summarize_formats(profile_every_trace(spark, data_dir, policy))


def ingest_traces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Parse each accepted trace line into a typed sample, without deduplicating.

    The samples are returned even if validation blocks the write. If provided, `output_dir` must contain the
    profile written by `profile_raw_traces`. Otherwise, the delivery is first profiled into a new directory.
    """
    run = PipelineRun(spark, output_dir, policy)
    delivery = open_delivery(spark, data_dir)
    if output_dir is None:
        stages.profile_delivery(run, delivery)
    return stages.ingest(run, delivery)


def classify_trace_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the parse status of each raw line, with its field count and unparseable metrics.

    Failed lines are written to `quarantined_lines` with their raw text to help fix the source data.
    """
    classified = open_delivery(spark, data_dir).classified()
    OutputFolder(spark, output_dir).write(
        tables.QUARANTINED_LINES, traces.filter_failed_lines(classified)
    )
    return classified.select(
        "source_file", "line_no", "status", "field_count", "coerced_cells"
    )


def ingest_error_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each trace file's lines by parse status to show which files have rejected lines and why.

    Blank lines and a header on line 1 do not count as data. A header on any other line is a parse failure.
    """
    table = tables.INGESTION_ERROR_SUMMARY
    summary = checkpoint(
        open_delivery(spark, data_dir).statistics().select(*table.columns)
    )
    OutputFolder(spark, output_dir).write(table, summary)
    return summary


def ingest_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Dry-run ingestion and return one row with its totals, time range, failure rate and pass/fail result."""
    return traces.compute_ingestion_totals(
        open_delivery(spark, data_dir).statistics(), policy
    )


def sample_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the first `preview_rows` samples in file and line order, and write them as CSV for spreadsheet use."""
    preview = checkpoint(
        traces.get_first_samples(
            open_delivery(spark, data_dir).parsed(), policy.preview_rows
        )
    )
    OutputFolder(spark, output_dir).write(tables.VM_METRICS_SAMPLE, preview)
    return preview
