"""General-purpose column expressions. Throughout the library a missing value is NULL, never NaN."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun, Handbook of Mathematical Functions, formula 26.2.17: p, then b1 to b5.
_NORMAL_TAIL_SCALE = 0.2316419
_NORMAL_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part, total) * 100


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def is_true(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def first_match(
    conditions: Mapping[object, Column | str], default: object = None
) -> Column:
    """Return the first label whose condition is true, or `default`. Conditions are columns or SQL strings."""
    case_expr = F
    for label, condition in conditions.items():
        case_expr = case_expr.when(
            F.expr(condition) if isinstance(condition, str) else condition, label
        )
    return case_expr.otherwise(default)


def translate(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in a small literal map, returning null if it is not found."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), key)


def round_robin(choices: Sequence[object], index: Column) -> Column:
    """Return the element of `choices` at the zero-based `index`, wrapping around at the end."""
    return F.get(F.lit(list(choices)), F.pmod(index, F.lit(len(choices))).cast("int"))


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown so that `value` is evaluated once even if rows are later filtered on it.

    Catalyst pushes a filter below the projections it references by inlining their expressions, which
    would parse every line many times. It cannot push a filter below a generator whose output it uses.
    """
    return F.explode(F.array(value))


def sorted_quantile(array_col: str, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array column, or null if it is empty."""
    position = f"(size({array_col}) - 1) * {quantile}d"
    lower = f"get({array_col}, int(floor({position})))"
    upper = f"get({array_col}, int(ceil({position})))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function P(Z >= z) to within 7.5e-8."""
    t = 1 / (1 + _NORMAL_TAIL_SCALE * F.abs(z))
    polynomial = F.lit(0.0)
    for coefficient in reversed(_NORMAL_TAIL_TERMS):
        polynomial = (polynomial + coefficient) * t
    tail = F.exp(z * z / -2) / math.sqrt(2 * math.pi) * polynomial
    return F.when(z >= 0, tail).otherwise(1 - tail)
