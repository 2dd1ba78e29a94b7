"""Column expressions: durations, calendar parts, CO2, speed and labels."""

from tripcarbon.functions.labels import (
    DAY_NAMES,
    MONTH_NAMES,
    day_label,
    hour_label,
    month_label,
    period_label,
)
from tripcarbon.functions.measures import avg_mph, fixed_decimals, trip_co2_kgs
from tripcarbon.functions.time import (
    day_of_week,
    duration_seconds,
    hour_of_day,
    in_years,
    month_of_year,
    ntz,
    pickup_year,
    week_iso,
    week_of_year,
)

__all__ = [
    "DAY_NAMES",
    "MONTH_NAMES",
    "avg_mph",
    "day_label",
    "day_of_week",
    "duration_seconds",
    "fixed_decimals",
    "hour_label",
    "hour_of_day",
    "in_years",
    "month_label",
    "month_of_year",
    "ntz",
    "period_label",
    "pickup_year",
    "trip_co2_kgs",
    "week_iso",
    "week_of_year",
]
