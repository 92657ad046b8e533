"""Profile and validate trace file formats by sampling the first lines of each file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brimwatch.functions.text import is_quoted, strip
from brimwatch.functions.traces import split_fields
from brimwatch.operators.traces import LOOKS_LIKE_HEADER, inspect_lines
from brimwatch.policy import Policy
from brimwatch.vocabulary import TRACE_WIDTH

# Profile columns and their default values for empty or blank files.
_PROFILE_DEFAULTS = {
    "sampled_line_count": 0,
    "any_quoted": False,
    "all_delimited": False,
    "header_exists": False,
    "header_columns": 0,
    "sample_columns": 0,
    "all_eleven": False,
    "timestamp_unit": "unknown",
}
PROFILE_COLUMNS = (*_PROFILE_DEFAULTS, "sample_datetime")

_QUOTE_CHECK_LINES = 3


def build_format_error_conditions(policy: Policy) -> dict[str, Column]:
    """Return the profile conditions that make a file invalid for ingestion, keyed by failure reason."""
    return {
        "line_width": F.expr("NOT all_eleven"),
        "sample_time": F.expr("sample_datetime IS NULL"),
        "sample_year": F.year("sample_datetime") != policy.expected_year,
    }


def profile_files(catalog: DataFrame, lines: DataFrame, policy: Policy) -> DataFrame:
    """Add `PROFILE_COLUMNS`, excerpts, `failure_reasons` and `passed` to each file in the catalog.

    The header candidate is the first non-blank line, regardless of its line number. Spark applies the line
    limit before the shuffle, so even a large file shuffles only a few lines per input split.
    """
    sampled_lines = (
        lines.filter(strip("line_text") != "")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("source_file").orderBy("line_no")),
        )
        .filter(f"place <= {policy.profile_lines}")
    )
    inspected = inspect_lines(sampled_lines).withColumn(
        "is_header", F.expr(f"place = 1 AND {LOOKS_LIKE_HEADER}")
    )
    data_line_rank = "if(field_count > 0 AND NOT is_header, place, NULL)"
    profiles = inspected.groupBy("source_file").agg(
        F.expr("count(*) AS sampled_line_count"),
        F.bool_or(is_quoted(F.col("trimmed"))).alias("any_quoted"),
        F.expr("bool_and(field_count > 1) AS all_delimited"),
        F.expr("bool_or(is_header) AS header_exists"),
        F.expr("max(field_count) FILTER (WHERE is_header) AS header_columns"),
        F.expr("max(text) FILTER (WHERE is_header) AS header_text"),
        F.expr(f"bool_and(nullif(field_count, 0) = {TRACE_WIDTH}) AS all_eleven"),
        F.expr(f"min_by(field_count, {data_line_rank}) AS sample_columns"),
        F.expr(f"min_by(timestamp_unit_detected, {data_line_rank}) AS timestamp_unit"),
        F.expr(f"min_by(datetime, {data_line_rank}) AS sample_datetime"),
        F.expr(f"min_by(text, {data_line_rank}) AS sample_text"),
        F.expr(
            f"sort_array(collect_list((place, text)) FILTER (WHERE place <= {_QUOTE_CHECK_LINES})) AS excerpt"
        ),
    )
    reasons = [
        F.when(condition, name)
        for name, condition in build_format_error_conditions(policy).items()
    ]
    return (
        catalog.join(profiles, "source_file", "left")
        .fillna(_PROFILE_DEFAULTS)
        .withColumns(
            {
                "header_fields_json": F.to_json(split_fields(F.col("header_text"))),
                "sample_fields_json": F.to_json(split_fields(F.col("sample_text"))),
                "opening_lines_json": F.to_json("excerpt.text"),
                "failure_reasons": F.concat_ws(", ", *reasons),
            }
        )
        .withColumn("passed", F.expr("failure_reasons = ''"))
        .drop("header_text", "sample_text", "excerpt")
    )


def summarize_formats(profiles: DataFrame) -> DataFrame:
    """Summarize files by quoting, header presence, column count and timestamp unit, with an example of each."""
    return profiles.groupBy(
        "any_quoted", "header_exists", "sample_columns", "timestamp_unit"
    ).agg(
        F.count("*").alias("file_count"),
        F.count_if(~F.col("passed")).alias("failed_files"),
        F.min("source_file").alias("example_file"),
        F.min("sample_datetime").alias("first_sample_datetime"),
        F.max("sample_datetime").alias("last_sample_datetime"),
    )
