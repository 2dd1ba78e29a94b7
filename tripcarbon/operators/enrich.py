"""Adding CO2, speed and calendar columns to clean trips.

Two ways to take the CO2 factor from the lookup, which behave differently
on a bad lookup:

* ``lookup_factor`` is an uncorrelated scalar subquery: no matching row
  gives NULL CO2 and two or more make the query fail. It adds no join.
* ``lookup_join`` pairs each trip with every matching lookup row: no match
  drops the fleet, k matches give k rows per trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.functions.measures import avg_mph, trip_co2_kgs
from tripcarbon.functions.time import (
    day_of_week,
    duration_seconds,
    hour_of_day,
    month_of_year,
    week_of_year,
)
from tripcarbon.operators.columns import TripColumns, standardize, tag_vehicle_type

# Columns of an enriched trip shared by every fleet, in report order.
TRIP_VIEW_COLUMNS = [
    "vehicle_type",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "trip_co2_kgs",
    "avg_mph",
    "hour_of_day",
    "day_of_week",
    "week_of_year",
    "month_of_year",
]


def lookup_rows(lookup: DataFrame, vehicle_type: str) -> DataFrame:
    """Lookup rows whose ``vehicle_type`` equals the key exactly (case and spaces matter)."""
    return lookup.where(F.col("vehicle_type") == F.lit(vehicle_type))


def lookup_factor(lookup: DataFrame, vehicle_type: str) -> Column:
    """The single ``co2_grams_per_mile`` of ``vehicle_type`` as a scalar-subquery column.

    NULL when no row matches; the query fails when more than one does.
    """
    return lookup_rows(lookup, vehicle_type).select("co2_grams_per_mile").scalar()


def add_trip_measures(
    trips: DataFrame,
    cols: TripColumns,
    factor: Column,
    vehicle_type: str,
    week_base: int = 0,
) -> DataFrame:
    """Clean trips with role columns renamed to the shared names, plus the fleet and
    ``trip_co2_kgs``, ``avg_mph``, ``hour_of_day``, ``day_of_week``,
    ``week_of_year`` (first week ``week_base``) and ``month_of_year``.

    ``passenger_count`` is stored as DOUBLE for every fleet.
    """
    std = standardize(trips, cols)
    dur = duration_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))
    return tag_vehicle_type(std, vehicle_type).withColumns(
        {
            "passenger_count": F.col("passenger_count").cast("double"),
            "trip_co2_kgs": trip_co2_kgs(F.col("trip_distance"), factor),
            "avg_mph": avg_mph(F.col("trip_distance"), dur),
            "hour_of_day": hour_of_day("pickup_ts"),
            "day_of_week": day_of_week("pickup_ts"),
            "week_of_year": week_of_year("pickup_ts", week_base),
            "month_of_year": month_of_year("pickup_ts"),
        }
    )


def enrich_with_factor(
    clean: DataFrame,
    cols: TripColumns,
    lookup: DataFrame,
    vehicle_type: str,
    week_base: int = 0,
) -> DataFrame:
    """Enrich one fleet's clean trips with the scalar factor (weeks 0-52 by default)."""
    return add_trip_measures(clean, cols, lookup_factor(lookup, vehicle_type), vehicle_type, week_base)


def lookup_join(trips: DataFrame, lookup: DataFrame, vehicle_type: str) -> DataFrame:
    """Each trip tagged with ``vehicle_type`` and joined with every matching lookup row.

    No match drops the trips, k matches give k rows per trip. The planner
    broadcasts the few matching rows.
    """
    tagged = tag_vehicle_type(trips, vehicle_type)
    factors = lookup_rows(lookup, vehicle_type).select("vehicle_type", "co2_grams_per_mile")
    return tagged.join(factors, "vehicle_type").select(*tagged.columns, "co2_grams_per_mile")


def enrich_joined(
    clean: DataFrame,
    cols: TripColumns,
    lookup: DataFrame,
    vehicle_type: str,
    week_base: int = 1,
) -> DataFrame:
    """Enrich by joining the lookup (ISO weeks 1-53 by default)."""
    paired = lookup_join(clean, lookup, vehicle_type)
    out = add_trip_measures(paired, cols, F.col("co2_grams_per_mile"), vehicle_type, week_base)
    return out.drop("co2_grams_per_mile")


def trip_view(enriched: DataFrame) -> DataFrame:
    """The columns of an enriched trip that every fleet shares."""
    return enriched.select(*TRIP_VIEW_COLUMNS)
