"""Closer looks at the clean trips: connections, percentiles, scenarios and doubtful rows.

Each job takes a Spark session and a delivery folder, as those of
``tripcarbon.plans.jobs``, and reads the clean trips that they share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcarbon.functions.measures import avg_mph
from tripcarbon.functions.time import duration_seconds, month_of_year, pickup_year
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import lookup_factor
from tripcarbon.operators.reports import EXACT_KG
from tripcarbon.plans.fleets import FLEETS, read_lookup, read_table
from tripcarbon.plans.jobs import MULTI_YEAR
from tripcarbon.plans.warehouse import warehouse_for


def enriched_columns(spark: SparkSession, folder: str, *columns: str, all_years: bool = False) -> DataFrame:
    """These columns of all fleets' enriched trips, of 2024 or of 2015-2024 with the history."""
    wh = warehouse_for(spark, folder)
    found = [wh.enriched(f, MULTI_YEAR, history=True) if all_years else wh.enriched(f) for f in FLEETS]
    return reduce(DataFrame.unionByName, [t.select("vehicle_type", *columns) for t in found if t is not None])


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and CO2 per fleet from each pickup borough to each dropoff borough; unknown boroughs are NULL.

    Trips are added up by pair of zones first, so only these few groups meet the zone names.
    """
    kg = F.col("trip_co2_kgs").cast(EXACT_KG)
    trips = enriched_columns(spark, folder, "pu_location_id", "do_location_id", "trip_co2_kgs")
    pairs = trips.groupBy("vehicle_type", "pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("n"), F.sum(kg).alias("kg"))
    zones = read_table(spark, folder, "taxi_zones")
    named = lambda zone, borough: zones.select(F.col("zone_id").alias(zone), F.col("borough").alias(borough))
    pairs = pairs.join(named("pu_location_id", "pickup_borough"), "pu_location_id", "left")
    pairs = pairs.join(named("do_location_id", "dropoff_borough"), "do_location_id", "left")
    return pairs.groupBy("vehicle_type", "pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"), F.sum("kg").cast("double").alias("total_co2_kg")
    )


def trip_co2_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of trip CO2 per fleet and month: always the value of a real trip.

    Equal values are counted together first. Miles come in hundredths up to
    100, so a month has a few thousand values to put in order, however many
    trips it has.
    """
    trips = enriched_columns(spark, folder, "month_of_year", "trip_co2_kgs")
    values = trips.groupBy("vehicle_type", F.col("month_of_year").cast("long").alias("month"), "trip_co2_kgs").agg(
        F.count("trip_co2_kgs").alias("times")
    )
    month = Window.partitionBy("vehicle_type", "month")
    ranked = values.withColumns({"upto": F.sum("times").over(month.orderBy("trip_co2_kgs")), "n": F.sum("times").over(month)})
    reached = lambda p: F.min(F.when(100 * F.col("upto") >= p * F.col("n"), F.col("trip_co2_kgs"))).alias(f"p{p}_kg")
    return ranked.groupBy("vehicle_type", "month").agg(F.first("n").alias("n"), reached(50), reached(90), reached(99))


def vehicle_switch_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """What each fleet emitted in 2024, beside what each vehicle type of the lookup would have emitted on its trips.

    CO2 is proportional to miles, so each fleet's miles are added up once.
    """
    wh, lookup = warehouse_for(spark, folder), read_lookup(spark, folder)
    # The lookup is kept by hand and has about ten rows.
    types = lookup.agg(F.collect_set(F.struct("vehicle_type", "co2_grams_per_mile"))).scalar()
    found = []
    for fleet in FLEETS:
        clean = wh.clean(fleet)
        if clean is None:
            continue
        miles = F.sum(F.col(resolve_columns(clean, fleet.name).distance).cast(EXACT_KG)).cast("double")
        total = clean.groupBy(F.lit(fleet.vehicle_type).alias("vehicle_type")).agg(miles.alias("miles"))
        found.append(total.withColumn("own", lookup_factor(lookup, fleet.vehicle_type)))
    totals = reduce(DataFrame.unionByName, found).withColumn("type", F.explode(types))
    return totals.select(
        "vehicle_type",
        F.col("type.vehicle_type").alias("switched_to"),
        F.col("type.co2_grams_per_mile").alias("co2_grams_per_mile"),
        (F.col("miles") * F.col("own") / 1000).alias("actual_kg"),
        (F.col("miles") * F.col("type.co2_grams_per_mile") / 1000).alias("switched_kg"),
    )


def speed_outliers(spark: SparkSession, folder: str, max_mph: float = 100) -> DataFrame:
    """Clean trips of 2015-2024 per fleet, vendor and month, and how many of them were faster than ``max_mph``."""
    wh, found = warehouse_for(spark, folder), []
    for fleet in FLEETS:
        clean = wh.clean(fleet, MULTI_YEAR, history=True)
        if clean is None:
            continue
        cols = resolve_columns(clean, fleet.name)
        found.append(
            clean.select(
                F.lit(fleet.vehicle_type).alias("vehicle_type"),
                "vendor_id",
                pickup_year(cols.pickup).cast("long").alias("pickup_year"),
                month_of_year(cols.pickup).cast("long").alias("month"),
                avg_mph(cols.distance, duration_seconds(cols.pickup, cols.dropoff)).alias("mph"),
            )
        )
    trips = reduce(DataFrame.unionByName, found)
    return trips.groupBy("vehicle_type", "vendor_id", "pickup_year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("mph") > max_mph).alias("outliers")
    )


def reversed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet and year of 2015-2024, the CO2 counted twice as a cancelled fare was sent as a second trip.

    A reversal repeats a trip's vendor, times, zones and miles with the
    opposite total. Both fall into one group by the total's size, so one
    grouping finds them without joining trips with trips.
    """
    same = ["vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "trip_distance"]
    trips = enriched_columns(spark, folder, *same, "total_amount", "trip_co2_kgs", all_years=True)
    negative = F.col("total_amount") < 0
    groups = trips.groupBy("vehicle_type", *same, F.abs("total_amount").alias("size")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(negative).alias("negatives"),
        F.count_if(F.col("total_amount") > 0).alias("positives"),
        F.sum(F.when(negative, F.col("trip_co2_kgs").cast(EXACT_KG))).alias("kg"),
    )
    matched = F.col("positives") > 0
    return groups.groupBy("vehicle_type", pickup_year("pickup_ts").cast("long").alias("pickup_year")).agg(
        F.sum("n").alias("trips"),
        F.sum(F.when(matched, F.col("negatives")).otherwise(0)).alias("reversals"),
        F.coalesce(F.sum(F.when(matched, F.col("kg"))).cast("double"), F.lit(0.0)).alias("double_counted_kg"),
    )
