"""Column expressions for parsing numbers, CSV fields and months from untrusted text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_LATIN_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_OTHER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _LATIN_SPACES + _OTHER_SPACES))
SPACES = r"\p{IsWhite_Space}*+"

# An ASCII decimal with optional sign and exponent. A plain cast would also accept `1d`, `1f` and `0x1p3`.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_MONTH_OR_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}(-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?)?\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` removes only the space character."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_quoted(text: Column) -> Column:
    """Check whether `text` starts and ends with a double quote."""
    return text.startswith('"') & text.endswith('"')


def unquote(text: Column) -> Column:
    """Remove one enclosing pair of double quotes."""
    inner_length = F.length(text) - 2
    return F.when(
        is_quoted(text) & (inner_length >= 0), F.substring(text, 2, inner_length)
    ).otherwise(text)


def parse_finite_number(text: Column) -> Column:
    """Parse all of `text` as a decimal number, returning null if it is malformed or overflows a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(rf"^{DECIMAL}\z") & (F.abs(number) < float("inf")), number)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving quotes; see `parse_csv_field`."""
    quoted_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def parse_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if the value is empty."""
    return F.when(
        ~field.isin("", '""'), F.replace(unquote(field), F.lit('""'), F.lit('"'))
    )


def parse_month_or_date(text: Column) -> Column:
    """Parse `YYYY-MM`, `YYYY-MM-DD` or `YYYY-MM-DD HH:MM:SS` as a date, returning null if it is invalid."""
    return F.when(text.rlike(_MONTH_OR_DAY), text.try_cast("date"))
