"""Parse a listing of trace files and their numbered lines into typed samples and parse statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions import traces
from brimwatch.functions.columns import first_match, zero_if_null, prevent_pushdown
from brimwatch.functions.text import strip, unquote
from brimwatch.operators.checks import require_any_row
from brimwatch.operators.skew import lookup_join
from brimwatch.policy import Policy
from brimwatch.session import checkpoint
from brimwatch.tables import VM_METRICS_CLEANED
from brimwatch.vocabulary import MEASURES, TRACE_SUFFIX, TRACE_WIDTH, UNKNOWN

TIMESTAMP_FAILURES = (
    "nonnumeric_timestamp",
    "unknown_timestamp_unit",
    "timestamp_conversion_error",
)
FAILURE_STATUSES = ("one_column", "wrong_width", *TIMESTAMP_FAILURES)
LOOKS_LIKE_HEADER = "contains(first_field, 'Timestamp')"
IS_ACCEPTED = "status = 'accepted'"
HAS_UNKNOWN_ORIGIN = f"'{UNKNOWN}' IN (trace_type, source_month_folder)"

# The failure rate defaults to 1 when there are no data lines.
_FAILURE_RATE = "coalesce(try_divide(sum(failed_rows), sum(data_rows_seen)), 1d)"
_UNKNOWN_ORIGIN_ROW_COUNT = (
    f"coalesce(sum(if({HAS_UNKNOWN_ORIGIN}, accepted_rows, 0)), 0)"
)
# The low 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_ROWS_PER_TASK_ID = 1 << 33


def build_trace_catalog(files: DataFrame) -> DataFrame:
    """Filter `files` to trace files and derive the trace type, month folder and VM id from each path."""
    path = F.col("source_file")
    return files.filter(path.endswith(TRACE_SUFFIX)).withColumns(
        {
            "trace_type": traces.trace_type(path),
            "source_month_folder": traces.extract_month_folder(path),
            "vm_id": traces.vm_id(path),
        }
    )


def describe_files(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the catalog with each file's line count and the number of files that share its VM id."""
    duplicate_vm_ids = (
        catalog.groupBy("vm_id").agg(F.count("*").alias("claims")).filter("claims > 1")
    )
    line_counts = lines.groupBy("source_file").count()
    return (
        lookup_join(catalog, checkpoint(duplicate_vm_ids), ["vm_id"], "left")
        .join(line_counts, "source_file", "left")
        .selectExpr(
            "source_file",
            "trace_type",
            "source_month_folder",
            "vm_id",
            "coalesce(claims, 1) AS files_with_vm_id",
            "coalesce(count, 0) AS line_count",
        )
    )


def count_files(catalog: DataFrame) -> DataFrame:
    """Count trace files by trace type, by month folder and in total. The total row is present even if it is 0."""
    file_count = F.count("*").alias("file_count")
    unpivoted = catalog.unpivot(
        [], ["trace_type", "source_month_folder"], "dimension", "label"
    )
    total = catalog.agg(
        F.lit("total").alias("dimension"), F.lit("all").alias("label"), file_count
    )
    return unpivoted.groupBy("dimension", "label").agg(file_count).unionByName(total)


def _with_fast_path(fast_path: Column | int, fallback: Column) -> Column:
    """Use the cheaper `fast_path` for plain lines and `fallback` otherwise. The two must agree on plain lines."""
    return F.when(F.col("is_plain"), fast_path).otherwise(fallback)


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add each line's trimmed and unquoted `text`, its field count and the timestamp parsed from its first field."""
    line = F.col("line_text")
    raw_first_field = F.substring_index("text", ";", 1)
    first_field = F.col("first_field")
    return (
        lines.withColumn("is_plain", traces.is_plain_line(line))
        .withColumn("trimmed", _with_fast_path(line, strip(line)))
        .withColumn("text", unquote(F.col("trimmed")))
        .withColumns(
            {
                "field_count": _with_fast_path(
                    TRACE_WIDTH, F.expr("if(text = '', 0L, size(split(text, ';')))")
                ),
                "first_field": _with_fast_path(raw_first_field, strip(raw_first_field)),
            }
        )
        .withColumn(
            "timestamp_raw",
            _with_fast_path(
                first_field.try_cast("bigint"), traces.parse_epoch(first_field)
            ),
        )
        .withColumns(
            {
                "timestamp_unit_detected": traces.infer_epoch_unit("timestamp_raw"),
                "datetime": traces.epoch_to_datetime("timestamp_raw"),
            }
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Inspect each line and assign a `status`: accepted, blank, header or one of `FAILURE_STATUSES`.

    The status depends only on a line's text and number, so files can be split and lines processed in any order.
    `coerced_cells` counts the measures that are coerced to null in an accepted line's sample.
    """
    status_conditions = {
        "blank": "field_count = 0",
        "header": f"line_no = 1 AND {LOOKS_LIKE_HEADER}",
        "one_column": "field_count = 1",
        "wrong_width": f"field_count != {TRACE_WIDTH}",
        "nonnumeric_timestamp": "timestamp_raw IS NULL",
        "unknown_timestamp_unit": "timestamp_unit_detected = 'unknown'",
        "timestamp_conversion_error": "datetime IS NULL",
    }
    classified = inspect_lines(lines).withColumn(
        "status", prevent_pushdown(first_match(status_conditions, default="accepted"))
    )
    invalid_count = _with_fast_path(0, traces.count_invalid_measures(F.col("text")))
    return classified.withColumn(
        "coerced_cells",
        F.when(F.expr(IS_ACCEPTED), invalid_count).otherwise(0).cast("bigint"),
    )


def filter_failed_lines(classified: DataFrame) -> DataFrame:
    """Return the classified data lines that failed to parse."""
    return classified.filter(F.col("status").isin(*FAILURE_STATUSES))


def parse_lines(classified: DataFrame) -> DataFrame:
    """Parse each line into `line_no`, `status`, `coerced_cells` and its sample columns, dropping the raw text.

    The input must include the catalog columns. An invalid measure is coerced to null and the rest of the sample
    is kept.
    """
    sanitized_text = _with_fast_path(
        F.col("text"), traces.blank_invalid_measures(F.col("text"))
    )
    tokenized = classified.withColumn(
        "cells", F.when(F.expr(IS_ACCEPTED), F.split(sanitized_text, ";"))
    )
    typed = tokenized.selectExpr(
        "*",
        "to_date(datetime) AS date",
        "trunc(to_date(datetime), 'month') AS month",
        "hour(datetime) AS hour",
        *(
            f"double(nullif(cells[{index}], '')) AS {name}"
            for index, name in enumerate(MEASURES, start=1)
        ),
    )
    finite_exprs = {
        name: f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
        for name in MEASURES
    }
    sample_exprs = (finite_exprs.get(name, name) for name in VM_METRICS_CLEANED.columns)
    return typed.selectExpr("line_no", "status", "coerced_cells", *sample_exprs)


def to_samples(parsed: DataFrame) -> DataFrame:
    """Return the typed sample and `line_no` of each accepted line."""
    return parsed.filter(IS_ACCEPTED).select("line_no", *VM_METRICS_CLEANED.columns)


def get_first_samples(parsed: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` samples in file and line order, numbered by `position`."""
    order_columns = ("source_file", "line_no")
    first_samples = to_samples(parsed).orderBy(*order_columns).limit(limit)
    return first_samples.select(
        F.row_number()
        .over(Window.orderBy(*order_columns))
        .cast("bigint")
        .alias("position"),
        "*",
    )


def with_line_annotations(parsed: DataFrame, preview_rows: int) -> DataFrame:
    """Add a `note` struct to the few parsed lines that need metadata the samples table does not store.

    These are lines that are not accepted or have coerced cells, plus each partition's first `preview_rows`
    samples. The latter always include the first samples of the whole batch, regardless of partitioning.
    """
    is_accepted = F.expr(IS_ACCEPTED)
    partition_row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK_ID
    ranked = parsed.sortWithinPartitions(
        ~is_accepted, "source_file", "line_no"
    ).withColumn("place", partition_row_index)
    is_preview = is_accepted & (F.col("place") < preview_rows)
    sample = F.struct(
        *(name for name in VM_METRICS_CLEANED.columns if name != "source_file")
    )
    annotation = F.struct(
        "source_file",
        "line_no",
        "status",
        "coerced_cells",
        F.when(is_preview, sample).alias("sample"),
    )
    return ranked.withColumn(
        "note",
        F.when(is_preview | ~is_accepted | (F.col("coerced_cells") > 0), annotation),
    )


def build_line_outcomes(samples: DataFrame, annotations: DataFrame) -> DataFrame:
    """Union samples and line annotations into the input for `compute_file_statistics`."""
    sample_outcomes = samples.selectExpr(
        "source_file", "'accepted' AS status", "datetime"
    )
    annotation_outcomes = annotations.selectExpr(
        "source_file", "nullif(status, 'accepted') AS status", "coerced_cells"
    )
    return sample_outcomes.unionByName(annotation_outcomes, allowMissingColumns=True)


def get_annotated_samples(annotations: DataFrame) -> DataFrame:
    """Return the parsed lines whose full sample was captured by `with_line_annotations`."""
    return annotations.filter("sample IS NOT NULL").select(
        "source_file", "line_no", "status", "sample.*"
    )


def compute_file_statistics(catalog: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the catalog with each file's time range and its classified or parsed lines counted by outcome.

    Lines are aggregated before the join, so a very large file does not cause join skew.
    """
    statuses_by_metric = {
        "data_rows_seen": ("accepted", *FAILURE_STATUSES),
        "failed_rows": FAILURE_STATUSES,
        "malformed_rows": ("one_column", "wrong_width"),
        **{
            f"{name}_rows": (name,)
            for name in ("accepted", "blank", "one_column", *TIMESTAMP_FAILURES)
        },
    }
    by_status = classified.groupBy("source_file", "status").agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(coerced_cells) AS cells"),
        F.expr("min(datetime) AS earliest"),
        F.expr("max(datetime) AS latest"),
    )
    by_file = by_status.groupBy("source_file").agg(
        *(
            F.expr(
                f"sum(lines) FILTER (WHERE status IN ({', '.join(map(repr, statuses))})) AS {name}"
            )
            for name, statuses in statuses_by_metric.items()
        ),
        F.expr("sum(cells) AS numeric_coerced_cells"),
        F.expr("min(earliest) FILTER (WHERE status = 'accepted') AS first_datetime"),
        F.expr("max(latest) FILTER (WHERE status = 'accepted') AS last_datetime"),
    )
    return catalog.join(by_file, "source_file", "left").fillna(
        0, [*statuses_by_metric, "numeric_coerced_cells"]
    )


def compute_ingestion_totals(file_stats: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate `compute_file_statistics` output into one row, with `passed` set if all checks pass."""

    def concat_accepted_labels(column: str) -> Column:
        return F.expr(
            f"array_join(sort_array(collect_set({column}) FILTER (WHERE accepted_rows > 0)), ', ')"
        )

    return file_stats.select(
        F.expr("count(*) AS file_count"),
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("data_rows_seen", "accepted_rows", "failed_rows")
        ),
        F.expr(f"{_FAILURE_RATE} AS failed_parse_rate"),
        F.expr("min(first_datetime) AS first_datetime"),
        F.expr("max(last_datetime) AS last_datetime"),
        concat_accepted_labels("trace_type").alias("trace_types"),
        concat_accepted_labels("source_month_folder").alias("month_folders"),
        F.expr(f"{_UNKNOWN_ORIGIN_ROW_COUNT} AS unknown_metadata_rows"),
        (sum(build_ingestion_checks(policy).values()) == 0).alias("passed"),
    )


def build_ingestion_checks(policy: Policy) -> dict[str, Column]:
    """Return the ingestion checks as aggregates that count violations in `compute_file_statistics` output."""
    return {
        "has_rows": require_any_row("accepted_rows > 0"),
        "known_type_and_folder": F.expr(_UNKNOWN_ORIGIN_ROW_COUNT),
        "failure_rate": (F.expr(_FAILURE_RATE) > policy.max_failure_rate).cast(
            "bigint"
        ),
    }
