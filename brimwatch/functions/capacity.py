"""Calculations and business rules for the capacity model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from brimwatch.functions.columns import first_match, is_true, percent, translate
from brimwatch.vocabulary import RISK_ACTIONS, THRESHOLDS, TIERS

_SECONDS_PER_DAY = 86_400
_KB_PER_TB = 1024**3
_DAYS_PER_MONTH = 30


def written_tb_per_day(write_kbps: Column) -> Column:
    """Convert a constant write rate from KB per second to TB per day."""
    return write_kbps * _SECONDS_PER_DAY / _KB_PER_TB


def initial_utilization_tier(fraction: Column) -> Column:
    """Return the tier for an initial utilization fraction. The first and last tiers are open-ended."""
    conditions = {tier.label: fraction < tier.high_fraction for tier in TIERS[:-1]}
    return first_match({**conditions, TIERS[-1].label: fraction.isNotNull()})


def forecast_headroom_columns() -> dict[str, Column]:
    """Derive utilization, free capacity and breach flags from `forecast_used_tb` and `usable_capacity_tb`."""
    utilization = percent("forecast_used_tb", "usable_capacity_tb")
    return {
        "forecast_utilization_pct": utilization,
        "forecast_free_capacity_tb": F.expr("usable_capacity_tb - forecast_used_tb"),
        **{
            f"breach_{threshold}_flag": is_true(utilization >= threshold)
            for threshold in THRESHOLDS
        },
    }


def threshold_reached(utilization: Column) -> Column:
    """Return the highest threshold that `utilization` meets or exceeds, or null if there is none."""
    return first_match(
        {threshold: utilization >= threshold for threshold in reversed(THRESHOLDS)}
    )


def days_to_months(days: Column) -> Column:
    """Convert days to 30-day planning months, rounding up."""
    return F.ceil(days / _DAYS_PER_MONTH)


def urgent_risk_level() -> Column:
    """Return `Critical` or `High` for a cluster that is or will soon be near capacity; otherwise null."""
    return first_match(
        {
            "Critical": "current_utilization_pct >= 90 OR days_until_90_pct <= 90",
            "High": "current_utilization_pct >= 85 OR days_until_85_pct <= 180",
        }
    )


def risk_level() -> Column:
    """Return the urgent risk level if any, `Medium` for elevated utilization or fast growth, otherwise `Low`."""
    fallback_level = first_match(
        {"Medium": "current_utilization_pct >= 75 OR is_fast"}, default="Low"
    )
    return F.coalesce(urgent_risk_level(), fallback_level)


def severity(level: Column | str) -> Column:
    """Rank a risk level from 1 (most urgent) to 4 (least urgent)."""
    return translate(
        level, {name: rank for rank, name in enumerate(RISK_ACTIONS, start=1)}
    )
