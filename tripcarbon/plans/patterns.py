"""How trips and their CO2 spread over time and place.

Each job takes a Spark session and a delivery folder, as those of
``tripcarbon.plans.jobs``, and reads the clean trips that they share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcarbon.functions.measures import trip_co2_kgs
from tripcarbon.functions.time import duration_seconds
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import lookup_factor
from tripcarbon.operators.hubs import rank_hubs
from tripcarbon.operators.intervals import latest_before, under_way
from tripcarbon.operators.reports import EXACT_KG, daily_totals
from tripcarbon.operators.summaries import merged, summarise
from tripcarbon.plans.fleets import FLEETS, read_lookup, read_table
from tripcarbon.plans.jobs import MULTI_YEAR
from tripcarbon.plans.studies import enriched_columns
from tripcarbon.plans.warehouse import warehouse_for
from tripcarbon.sources.tables import StageTables

# Zones that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)


def _with_borough(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """``rows`` with ``pickup_borough`` in place of the pickup zone; NULL for zones without one."""
    zones = read_table(spark, folder, "taxi_zones")
    zones = zones.select(F.col("zone_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough"))
    return rows.join(zones, "pu_location_id", "left").drop("pu_location_id")


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips on the road in each minute and the CO2 they emit in it, per fleet and pickup borough."""
    trips = enriched_columns(spark, folder, "pu_location_id", "pickup_ts", "dropoff_ts", "trip_co2_kgs")
    trips = _with_borough(spark, folder, trips)
    found = under_way(trips, ["vehicle_type", "pickup_borough"], "pickup_ts", "dropoff_ts", "trip_co2_kgs")
    return found.select(
        "vehicle_type", "pickup_borough", "minute_start", F.col("n").alias("trips"), F.col("amount").alias("co2_kg")
    )


def empty_return_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each pickup in a known zone, the last time before it at which a taxi of the fleet became free there."""
    wh, trips = warehouse_for(spark, folder), []
    for fleet in FLEETS:
        clean = wh.clean(fleet)
        if clean is not None:
            cols = resolve_columns(clean, fleet.name)
            times = [F.col(cols.pickup).alias("pickup_ts"), F.col(cols.dropoff).alias("dropoff_ts")]
            trips.append(clean.select(F.lit(fleet.vehicle_type).alias("vehicle_type"), "pu_location_id", "do_location_id", *times))
    trips = reduce(DataFrame.unionByName, trips)
    known = lambda zone: ~F.col(zone).isin(*UNKNOWN_ZONES)
    pickups = trips.where(known("pu_location_id"))
    pickups = pickups.select("vehicle_type", F.col("pu_location_id").alias("zone_id"), "pickup_ts")
    freed = trips.where(known("do_location_id") & (F.col("dropoff_ts") > F.col("pickup_ts")))
    freed = freed.select("vehicle_type", F.col("do_location_id").alias("zone_id"), F.col("dropoff_ts").alias("pickup_ts"))
    found = latest_before(pickups, freed, ["vehicle_type", "zone_id"], "pickup_ts")
    gap = duration_seconds("latest", "pickup_ts").alias("gap_seconds")
    return found.select("vehicle_type", "zone_id", "pickup_ts", F.col("latest").alias("last_free_ts"), gap)


def stored_trip_summaries(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Trips and CO2 percentiles of every span of ``months`` months of 2015-2024, from stored monthly summaries.

    The summaries are written to a table of their own, one row for each fleet
    and month; the spans are answered from it without reading trips.
    """
    wh, lookup = warehouse_for(spark, folder), read_lookup(spark, folder)
    stages, found = StageTables.of_job(spark, "trip-summaries", folder), []
    for fleet in FLEETS:
        clean = wh.clean(fleet, MULTI_YEAR, history=True)
        if clean is None:
            continue
        cols = resolve_columns(clean, fleet.name)
        keys = {"vehicle_type": F.lit(fleet.vehicle_type), "month": F.trunc(F.col(cols.pickup).cast("date"), "month")}
        kg = trip_co2_kgs(F.col(cols.distance), lookup_factor(lookup, fleet.vehicle_type))
        found.append(summarise(clean.withColumns(keys), list(keys), F.xxhash64(*clean.columns), kg))
    stored = stages.replace("monthly_summaries", reduce(DataFrame.unionByName, found))

    # A month belongs to the spans that end with it and with each of the following ones.
    first = F.add_months(F.lit(f"{MULTI_YEAR.first_year}-01-01").cast("date"), months - 1)
    end = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    spans = stored.withColumn("last_month", end)
    spans = spans.where((F.col("last_month") >= first) & (F.year("last_month") <= MULTI_YEAR.last_year))
    return merged(spans, ["vehicle_type", "last_month"], {"p50_kg": 0.5, "p90_kg": 0.9})


def emissions_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and CO2 by fleet, pickup borough and month, with all subtotals and the grand total.

    Trips are added up by fleet, zone and month first; only these few groups are multiplied by the cube.
    """
    kg = F.col("trip_co2_kgs").cast(EXACT_KG)
    trips = enriched_columns(spark, folder, "pu_location_id", "month_of_year", "trip_co2_kgs")
    groups = trips.groupBy("vehicle_type", "pu_location_id", F.col("month_of_year").cast("long").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(kg).alias("kg")
    )
    left_out = {"vehicle_type": "all_fleets", "pickup_borough": "all_boroughs", "month": "all_months"}
    cube = _with_borough(spark, folder, groups).cube(*left_out).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in left_out.items()],
        F.sum("n").alias("trips"),
        F.sum("kg").cast("double").alias("total_co2_kg"),
    )
    return cube.select(*left_out, *left_out.values(), "trips", "total_co2_kg")


def _median(values) -> F.Column:
    """Of a sorted array; the mean of the middle two if it has an even number of values."""
    at = lambda share: F.get(values, F.floor((F.size(values) - share) / 2).cast("int"))
    return (at(0) + at(1)) / 2


def unusual_days(spark: SparkSession, folder: str, weeks: int = 8, limit: float = 5) -> DataFrame:
    """Each fleet's CO2 on every date of 2024, beside what the same weekday brought in the ``weeks`` weeks before.

    A date is unusual if it differs from the median of these weeks by more
    than ``limit`` times their median distance from it.
    """
    totals = daily_totals(warehouse_for(spark, folder).trips()).where("total_co2_kg is not null")
    year = F.sequence(F.lit("2024-01-01").cast("date"), F.lit("2024-12-31").cast("date"))
    dates = totals.select("vehicle_type").distinct().withColumn("pickup_date", F.explode(year))
    days = dates.join(totals, ["vehicle_type", "pickup_date"], "left")
    days = days.withColumn("total_co2_kg", F.coalesce("total_co2_kg", F.lit(0.0)))
    # Every date has a row, so the rows before one are the weeks before it.
    before = Window.partitionBy("vehicle_type", F.dayofweek("pickup_date")).orderBy("pickup_date").rowsBetween(-weeks, -1)
    days = days.withColumn("before", F.sort_array(F.collect_list("total_co2_kg").over(before)))
    days = days.where(F.size("before") == weeks).withColumn("usual_kg", _median(F.col("before")))
    away = F.sort_array(F.transform("before", lambda kg: F.abs(kg - F.col("usual_kg"))))
    days = days.withColumn("away", away).withColumn("spread_kg", _median(F.col("away")))
    unusual = F.abs(F.col("total_co2_kg") - F.col("usual_kg")) > limit * F.col("spread_kg") + 0.001
    return days.select("vehicle_type", "pickup_date", "total_co2_kg", "usual_kg", "spread_kg", unusual.alias("unusual"))


def zone_hubs(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Each fleet's zones scored by the CO2 that flows through them; hubs fed by other hubs count more."""
    trips = enriched_columns(spark, folder, "pu_location_id", "do_location_id", "trip_co2_kgs")
    known = ~F.col("pu_location_id").isin(*UNKNOWN_ZONES) & ~F.col("do_location_id").isin(*UNKNOWN_ZONES)
    flows = trips.where(known).groupBy("vehicle_type", "pu_location_id", "do_location_id")
    flows = flows.agg(F.sum(F.col("trip_co2_kgs").cast(EXACT_KG)).cast("double").alias("kg"))
    return rank_hubs(flows.where("kg > 0"), "vehicle_type", "pu_location_id", "do_location_id", "kg", damping)
