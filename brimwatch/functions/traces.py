"""Column expressions for parsing trace files: VM metadata from paths and samples from lines."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from brimwatch.functions.columns import first_match
from brimwatch.functions.text import DECIMAL, SPACES
from brimwatch.vocabulary import MEASURES, TRACE_SUFFIX, TRACE_TYPES, UNKNOWN

# Valid epoch ranges in seconds and milliseconds. The last bound is the start of the year 10000.
_SECONDS_FROM, _SECONDS_TO = "1e9", "2e9"
_MILLISECONDS_FROM = "1e12"
_MILLISECONDS_BELOW = "253402300800000d"

# An integer epoch and ten unsigned decimals, optionally in quotes. The line length limit ensures all are finite.
_PLAIN_NUMBER = r"[0-9]+(?:\.[0-9]+(?:E-?[0-9])?)?"
_PLAIN_LINE = rf'^("?)[0-9]{{1,15}}(?:;[ \t]*{_PLAIN_NUMBER}){{{len(MEASURES)}}}\1\z'
_PLAIN_LINE_BYTES = 300
_MEASURE_FIELD = rf";(?:{SPACES}({DECIMAL}){SPACES}(?=;|\z)|[^;]*+)"
_TIME_FIELD = rf"^(?:{DECIMAL}|[+-]?(?i:nan|inf|infinity))\z"


def _first_segment(path: Column, pattern: str) -> Column:
    segment = F.regexp_substr(path, F.lit(rf"(?<![^/])(?:{pattern})(?![^/])"))
    return F.coalesce(segment, F.lit(UNKNOWN))


def trace_type(path: Column) -> Column:
    """Extract the first path segment that matches a storage profile name."""
    return _first_segment(path, "|".join(TRACE_TYPES))


def extract_month_folder(path: Column) -> Column:
    """Extract the first year-month path segment, such as `2013-8`, without normalizing it."""
    return _first_segment(path, "[0-9]{4}-[0-9]{1,2}")


def vm_id(path: Column) -> Column:
    """Build a VM ID from the full relative path, so identical file names in different folders do not collide."""

    def sanitize_segment(segment: Column) -> Column:
        sanitized = F.btrim(
            F.regexp_replace(segment, "[^A-Za-z0-9_-]+", "_"), F.lit("_")
        )
        return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit("unknown"))

    stem = F.regexp_replace(path, rf"{re.escape(TRACE_SUFFIX)}\z", "")
    return F.array_join(F.transform(F.split(stem, "/"), sanitize_segment), "_")


def is_plain_line(line: Column) -> Column:
    """Check whether a raw line has the most common format, which needs no trimming or per-field validation."""
    return (F.octet_length(line) <= _PLAIN_LINE_BYTES) & line.rlike(_PLAIN_LINE)


def split_fields(line: Column) -> Column:
    """Split a non-empty line on semicolons, dropping the whitespace after each delimiter."""
    return F.split(line, f";{SPACES}")


def parse_epoch(field: Column) -> Column:
    """Parse a stripped time field as a double, or return null. `nan` and `inf` parse but are not valid timestamps."""
    return F.when(
        field.rlike(_TIME_FIELD),
        F.coalesce(field.try_cast("double"), F.lit(float("nan"))),
    )


def infer_epoch_unit(epoch: str) -> Column:
    """Infer the unit of each epoch value from its magnitude, because the unit in the header is often wrong."""
    units = {
        "seconds": f"{epoch} BETWEEN {_SECONDS_FROM} AND {_SECONDS_TO}",
        "milliseconds": f"{epoch} >= {_MILLISECONDS_FROM} AND NOT isnan({epoch})",
    }
    return first_match(units, default="unknown")


def epoch_to_datetime(epoch: str) -> Column:
    """Convert an epoch to a UTC TIMESTAMP_NTZ, rounded to the microsecond, regardless of the session time zone."""
    # Scale the integer and fractional parts separately, as their sum may not be exactly representable as a double.
    whole = f"floor({epoch})"
    fraction = f"({epoch} - floor({epoch}))"
    return F.expr(f"""
        TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * CASE
            WHEN {epoch} BETWEEN {_SECONDS_FROM} AND {_SECONDS_TO}
                THEN {whole} * 1000000 + bigint(rint({fraction} * 1e6))
            WHEN {epoch} >= {_MILLISECONDS_FROM} AND {epoch} < {_MILLISECONDS_BELOW}
                THEN {whole} * 1000 + bigint(rint({fraction} * 1e3))
        END""")


def blank_invalid_measures(line: Column) -> Column:
    """Replace each measure in `line` that is not a decimal number with an empty field."""
    return F.regexp_replace(line, _MEASURE_FIELD, ";$1")


def count_invalid_measures(line: Column) -> Column:
    """Count the measures that are not finite numbers in a line with the expected number of fields."""
    fields = F.array_remove(
        F.slice(F.split(blank_invalid_measures(line), ";"), 2, len(MEASURES)), ""
    )
    finite_values = F.array_remove(
        F.array_remove(fields.cast("array<double>"), math.inf), -math.inf
    )
    return len(MEASURES) - F.size(finite_values)
