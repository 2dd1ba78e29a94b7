"""Reports over enriched trips: period means, extremes, largest trips and totals.

All reports take the enriched trips of any number of fleets, told apart by
``vehicle_type``, and group by fleet instead of looping over fleets. Every
aggregate is a hash aggregate with a map-side partial step, so however the
trips are skewed (one hot zone, one busy month) only a few hundred partial
rows per task cross the shuffle: a fleet has at most 24 hours, 7 weekdays,
53 weeks and 12 months.

Order rules (fixed here because the data has ties): the heaviest period has
the largest mean, the lightest the smallest; ties go to the lower period
number at both ends; a NULL mean ranks last, i.e. below every real mean
when ranking heaviest first, so it is the lightest when present. The
largest trip breaks CO2 ties by the longer distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcarbon.functions.labels import month_label, period_label
from tripcarbon.functions.measures import fixed_decimals
from tripcarbon.functions.time import month_of_year, pickup_year

# Period kinds and the enriched column each groups by, in report order.
PERIOD_COLUMNS = {
    "hour": "hour_of_day",
    "day": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}


# Exact decimal type for summing kilograms: per-trip values are taken to 10
# decimals (0.1 micrograms), far below the precision of the inputs.
EXACT_KG = "decimal(38,10)"


def exact_mean(kg: Column) -> Column:
    """Mean of ``kg`` (NULLs ignored) summed in exact decimal, returned as DOUBLE.

    A double sum depends on the order rows are added, which depends on the
    partitioning, so two periods whose true means are equal could come out
    a few units in the last place apart and the tie rule would not apply.
    Summing exact decimals makes equal means equal doubles, and makes the
    result the same however the data is partitioned.
    """
    return F.avg(kg.cast(EXACT_KG)).cast("double")


def exact_sum(kg: Column) -> Column:
    """Sum of ``kg`` (NULLs ignored, NULL when all are) in exact decimal, returned as DOUBLE.

    The same total however the trips are partitioned, so reruns and
    repartitioned runs give bit-identical reports.
    """
    return F.sum(kg.cast(EXACT_KG)).cast("double")


def mean_of(total: Column, count: Column) -> Column:
    """A mean as DOUBLE from an exact total and the number of values; NULL when there are none.

    The total is widened so that the mean keeps 16 decimals.
    """
    return F.when(count > 0, total.cast("decimal(38,16)") / count.cast("decimal(20,0)")).cast("double")


def period_means(enriched: DataFrame, kinds: list[str] | None = None, min_trips: int = 0) -> DataFrame:
    """Per fleet, kind and period present: ``mean_kg`` (NULLs ignored) and ``n`` (all trips).

    Only periods with more than ``min_trips`` trips are kept (by default
    every period that has a trip). Trips are first added up by all periods at
    once, and only these few thousand groups are expanded to one row per kind.
    """
    kinds = kinds or list(PERIOD_COLUMNS)
    groups = enriched.groupBy("vehicle_type", *[PERIOD_COLUMNS[k] for k in kinds]).agg(
        F.sum(F.col("trip_co2_kgs").cast(EXACT_KG)).alias("total"),
        F.count("trip_co2_kgs").alias("values"),
        F.count(F.lit(1)).alias("trips"),
    )
    args = ", ".join(f"'{k}', {PERIOD_COLUMNS[k]}" for k in kinds)
    means = (
        groups.select("vehicle_type", "total", "values", "trips", F.expr(f"stack({len(kinds)}, {args}) AS (kind, period)"))
        .groupBy("vehicle_type", "kind", "period")
        .agg(mean_of(F.sum("total"), F.sum("values")).alias("mean_kg"), F.sum("trips").alias("n"))
    )
    return means.where(F.col("n") > F.lit(int(min_trips)))


def rank_periods(means: DataFrame) -> DataFrame:
    """``period_means`` plus ``rank_desc``: 1 is the heaviest, NULL means last, ties by lower period.

    The window is partitioned by fleet and kind and holds at most 53 rows.
    """
    w = Window.partitionBy("vehicle_type", "kind").orderBy(
        F.col("mean_kg").desc_nulls_last(), F.col("period").asc_nulls_last()
    )
    return means.withColumn("rank_desc", F.row_number().over(w).cast("long"))


def _heaviest_key() -> Column:
    # Largest real mean first; among equal means the lower period (larger -period).
    return F.struct(
        F.col("mean_kg").isNotNull().alias("has_mean"),
        F.col("mean_kg").alias("mean"),
        (-F.col("period")).alias("neg_period"),
        F.col("period").alias("period"),
        F.col("n").alias("n"),
    )


def _lightest_key() -> Column:
    # NULL means rank last, so they are the lightest; then the smallest mean; then the lower period.
    return F.struct(
        F.col("mean_kg").isNotNull().alias("has_mean"),
        F.col("mean_kg").alias("mean"),
        F.col("period").alias("period"),
        F.col("n").alias("n"),
    )


def extremes_wide(means: DataFrame) -> DataFrame:
    """Per fleet and kind: ``heaviest_period, heaviest_kg, heaviest_n, lightest_period, lightest_kg, lightest_n``."""
    agg = means.groupBy("vehicle_type", "kind").agg(
        F.max(_heaviest_key()).alias("h"), F.min(_lightest_key()).alias("l")
    )
    return agg.select(
        "vehicle_type",
        "kind",
        F.col("h.period").alias("heaviest_period"),
        F.col("h.mean").alias("heaviest_kg"),
        F.col("h.n").alias("heaviest_n"),
        F.col("l.period").alias("lightest_period"),
        F.col("l.mean").alias("lightest_kg"),
        F.col("l.n").alias("lightest_n"),
    )


def extremes_long(means: DataFrame) -> DataFrame:
    """Per fleet, kind and role ('heaviest', 'lightest'): ``period, label, mean_kg, n``."""
    wide = extremes_wide(means)
    long = wide.select(
        "vehicle_type",
        "kind",
        F.expr(
            "stack(2, 'heaviest', heaviest_period, heaviest_kg, heaviest_n, "
            "'lightest', lightest_period, lightest_kg, lightest_n) AS (role, period, mean_kg, n)"
        ),
    )
    return long.select(
        "vehicle_type",
        "kind",
        "role",
        "period",
        period_label(F.col("kind"), F.col("period")).alias("label"),
        "mean_kg",
        "n",
    )


def largest_trip(enriched: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per fleet (and group): the highest ``trip_co2_kgs``, that trip's ``trip_distance`` and the trip count ``n``.

    Ties on CO2 go to the longer trip. NULL CO2 never wins; a group whose
    CO2 is all NULL gets NULLs. Written as two hash aggregates joined on the
    group key instead of one maximum over a (kg, miles) struct: a struct
    maximum can only run as a sort-based aggregate, which would sort every
    trip inside every task. The maxima, one row per fleet and calendar group,
    are broadcast, so no trip is shuffled.
    """
    keep = ["vehicle_type", *(group_cols or [])]
    trips = enriched.select(*keep, "trip_co2_kgs", "trip_distance")
    top = trips.groupBy(*keep).agg(F.max("trip_co2_kgs").alias("top_kg"), F.count(F.lit(1)).alias("n"))
    same = lambda a, b: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keep]
    t, m = trips.where("trip_co2_kgs IS NOT NULL").alias("t"), F.broadcast(top).alias("m")
    best = (
        t.join(m, [*same("t", "m"), F.col("t.trip_co2_kgs") == F.col("m.top_kg")])
        .groupBy(*[F.col(f"m.{k}").alias(k) for k in keep])
        .agg(F.max("t.trip_distance").alias("miles"))
    )
    return (
        top.alias("m")
        .join(F.broadcast(best).alias("b"), same("m", "b"), "left")
        .select(*[f"m.{k}" for k in keep], F.col("top_kg").alias("trip_co2_kgs"), F.col("miles").alias("trip_distance"), "n")
    )


UNKNOWN_ZONES = (264, 265)


def zone_extremes(enriched: DataFrame, zones: DataFrame, min_trips: int = 30) -> DataFrame:
    """Per fleet, the pickup zones with the highest and the lowest mean CO2 per trip, with their names.

    ``enriched`` has ``vehicle_type``, ``pu_location_id`` and ``trip_co2_kgs``.
    Zones with fewer than ``min_trips`` trips, and the ids of unknown zones,
    take no part. Ties go to the lower zone; a mean that is NULL ranks last at
    both ends. Zones missing from ``zones`` can win; their names are NULL.
    """
    means = (
        enriched.where(~F.col("pu_location_id").isin(*UNKNOWN_ZONES))
        .groupBy("vehicle_type", F.col("pu_location_id").alias("zone_id"))
        .agg(exact_mean(F.col("trip_co2_kgs")).alias("mean_kg"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_trips)
    )
    fleet = Window.partitionBy("vehicle_type")
    picked = None
    for role, order in (("heaviest", F.col("mean_kg").desc_nulls_last()), ("lightest", F.col("mean_kg").asc_nulls_last())):
        first = F.row_number().over(fleet.orderBy(order, "zone_id"))
        one = means.withColumn("place", first).where("place = 1").withColumn("role", F.lit(role))
        picked = one if picked is None else picked.unionByName(one)
    return picked.join(zones.select("zone_id", "borough", "zone_name"), "zone_id", "left").select(
        "vehicle_type", "role", "zone_id", "borough", "zone_name", "mean_kg", "n"
    )


def report_rows(enriched: DataFrame) -> DataFrame:
    """The emissions report: per fleet the largest trip and the 8 extremes rows.

    Columns: ``vehicle_type, item, role, period, label, kg, n, miles``.
    A fleet without trips has no rows.
    """
    biggest = largest_trip(enriched).select(
        "vehicle_type",
        F.lit("largest_trip").alias("item"),
        F.lit("largest").alias("role"),
        F.lit(None).cast("long").alias("period"),
        F.lit(None).cast("string").alias("label"),
        F.col("trip_co2_kgs").alias("kg"),
        F.lit(None).cast("long").alias("n"),
        F.col("trip_distance").alias("miles"),
    )
    ext = extremes_long(period_means(enriched)).select(
        "vehicle_type",
        F.col("kind").alias("item"),
        "role",
        "period",
        "label",
        F.col("mean_kg").alias("kg"),
        "n",
        F.lit(None).cast("double").alias("miles"),
    )
    return biggest.unionByName(ext)


def monthly_totals(enriched: DataFrame, with_counts: bool = False) -> DataFrame:
    """Per fleet and month with trips: ``month`` and ``total_co2_kg`` (NULLs ignored), in month order.

    The sort runs on the aggregated rows (at most 12 per fleet and year).
    """
    aggs = [exact_sum(F.col("trip_co2_kgs")).alias("total_co2_kg")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("trips"))
    totals = enriched.groupBy("vehicle_type", F.col("month_of_year").alias("month")).agg(*aggs)
    return totals.orderBy(F.col("vehicle_type").desc_nulls_last(), F.col("month").asc_nulls_last())


def totals_by_year(enriched: DataFrame) -> DataFrame:
    """Trips and CO2 total per fleet, pickup year and month."""
    year, month = pickup_year("pickup_ts").cast("long"), month_of_year("pickup_ts").cast("long")
    return enriched.groupBy("vehicle_type", year.alias("pickup_year"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("trip_co2_kgs")).alias("total_co2_kg")
    )


def monthly_series(enriched: DataFrame) -> DataFrame:
    """Monthly totals of all fleets in one long series, with month labels."""
    return monthly_totals(enriched).select(
        "vehicle_type", "month", month_label("month").alias("month_label"), "total_co2_kg"
    )


def monthly_series_wide(enriched: DataFrame, vehicle_types: list[str]) -> DataFrame:
    """One row per month with trips, one ``{vehicle_type}_kg`` column per fleet.

    The fleets are listed, so the pivot needs no extra pass to find them.
    """
    wide = (
        enriched.groupBy(F.col("month_of_year").alias("month"))
        .pivot("vehicle_type", vehicle_types)
        .agg(exact_sum(F.col("trip_co2_kgs")))
    )
    return wide.select(
        "month",
        month_label("month").alias("month_label"),
        *[F.col(f"`{v}`").alias(f"{v}_kg") for v in vehicle_types],
    )


def daily_totals(enriched: DataFrame) -> DataFrame:
    """Per fleet and wall-clock pickup date: ``trips`` and ``total_co2_kg``."""
    return enriched.groupBy("vehicle_type", F.col("pickup_ts").cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("trip_co2_kgs")).alias("total_co2_kg")
    )


def hour_day_matrix(enriched: DataFrame) -> DataFrame:
    """Per fleet, weekday and hour with trips: ``mean_kg`` and ``n``."""
    return enriched.groupBy("vehicle_type", "day_of_week", "hour_of_day").agg(
        exact_mean(F.col("trip_co2_kgs")).alias("mean_kg"), F.count(F.lit(1)).alias("n")
    )


def avg_speed_by_hour(enriched: DataFrame) -> DataFrame:
    """Per fleet and hour: all ``trips``, ``timed_trips`` with a speed, and their ``mean_mph``."""
    return enriched.groupBy("vehicle_type", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("avg_mph").alias("timed_trips"),
        F.avg("avg_mph").alias("mean_mph"),
    )


def format_report(report: DataFrame) -> DataFrame:
    """Report text: kilograms with 4 decimals and miles with 2."""
    return report.select(
        "vehicle_type",
        "item",
        "role",
        fixed_decimals("kg", 4).alias("kg_text"),
        fixed_decimals("miles", 2).alias("miles_text"),
    )
