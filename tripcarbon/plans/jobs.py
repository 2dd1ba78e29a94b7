"""Runnable jobs: each takes a Spark session and a delivery folder and returns a DataFrame.

A delivery folder holds ``yellow_tripdata.parquet``,
``yellow_tripdata_late.parquet`` (a later yellow delivery whose layout has
drifted), ``green_tripdata.parquet`` and ``vehicle_emissions.parquet``.
Jobs that write tables write them under ``spark.checkpoint.dir``; jobs that
report on enriched trips share one set of stage tables per folder
(``warehouse_for``), so the cleaning shuffle runs once per application.

Each job's name says what it computes; its docstring says what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.functions.labels import period_label
from tripcarbon.functions.measures import avg_mph as avg_mph_expr
from tripcarbon.functions.measures import trip_co2_kgs as trip_co2_expr
from tripcarbon.functions.time import duration_seconds as duration_expr
from tripcarbon.functions.time import (
    day_of_week,
    hour_of_day,
    month_of_year,
    pickup_year,
    week_iso,
    week_of_year,
)
from tripcarbon.operators import cleaning, quality, reports
from tripcarbon.operators.cleaning import CleaningRules
from tripcarbon.operators.columns import resolve_columns, standardize
from tripcarbon.operators.columns import tag_vehicle_type as tag_expr
from tripcarbon.operators.enrich import enrich_with_factor, lookup_factor, lookup_rows
from tripcarbon.operators.enrich import lookup_join as lookup_join_op
from tripcarbon.operators.merge import MONTH_PARTITIONS, ROW_HASH, create_hashed_table, merge_new_rows
from tripcarbon.plans.fleets import (
    FLEETS,
    GREEN,
    VEHICLE_TYPES,
    YELLOW,
    read_fleet_raw,
    read_lookup,
    read_table,
)
from tripcarbon.plans.pipeline import EmissionsPipeline, clean_summary, enriched_tests, log_rows
from tripcarbon.plans.warehouse import warehouse_for
from tripcarbon.sources.deliveries import read_monthly_files, read_monthly_range, schema_drift, stack_deliveries
from tripcarbon.sources.lookup import read_lookup_csv
from tripcarbon.sources.tables import StageTables

MULTI_YEAR = CleaningRules(first_year=2015, last_year=2024)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _fleets_raw(spark: SparkSession, folder: str):
    """(fleet, stacked raw deliveries, resolved columns) for every fleet with deliveries."""
    out = []
    for fleet in FLEETS:
        raw = read_fleet_raw(spark, folder, fleet)
        if raw is not None:
            out.append((fleet, raw, resolve_columns(raw, fleet.name)))
    return out


# ---- load and stage tables ---------------------------------------------------


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write one raw table per fleet from all its deliveries; ``vehicle_type, raw_rows``."""
    pipeline = EmissionsPipeline(spark, StageTables.of_job(spark, "load", folder))
    return pipeline.load({f.name: read_fleet_raw(spark, folder, f) for f in FLEETS})


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each fleet into a clean table; counts before and after and the four leftover checks."""
    pipeline = EmissionsPipeline(spark, StageTables.of_job(spark, "clean", folder))
    return pipeline.clean({f.name: read_fleet_raw(spark, folder, f) for f in FLEETS})


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean trip of both fleets with CO2 (scalar factor), speed and calendar parts (weeks 0-52)."""
    pipeline = EmissionsPipeline(spark, StageTables.of_job(spark, "enrich", folder))
    pipeline.enrich(read_lookup(spark, folder), {f.name: read_fleet_raw(spark, folder, f) for f in FLEETS})
    return pipeline.enriched()


def enrich_trips_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips paired with matching lookup rows, with CO2, speed and calendar parts (ISO weeks)."""
    pipeline = EmissionsPipeline(spark, StageTables.of_job(spark, "enrich-joined", folder), week_base=1, joined=True)
    pipeline.enrich(read_lookup(spark, folder), {f.name: read_fleet_raw(spark, folder, f) for f in FLEETS})
    return pipeline.enriched()


def check_enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Not-NULL CO2 and 0-52 week tests per fleet; fails the run when a test fails.

    The results of all tests are stored as ``test_results`` first, replacing those of an earlier run, so a
    failed run can be looked into.
    """
    wh, stages = warehouse_for(spark, folder), StageTables.of_job(spark, "enriched-tests", folder)
    results = stages.replace("test_results", enriched_tests({f.vehicle_type: wh.enriched(f) for f in FLEETS}, spark))
    quality.assert_passed(results, "enriched-table tests")
    return results


def emissions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet: the largest trip and the heaviest and lightest hour, day, week and month."""
    return reports.report_rows(warehouse_for(spark, folder).trips())


def emissions_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run load, clean, enrich, tests and monthly totals into fresh stage tables; return the report."""
    pipeline = EmissionsPipeline(spark, StageTables.of_job(spark, "end-to-end", folder))
    return pipeline.run({f.name: read_fleet_raw(spark, folder, f) for f in FLEETS}, read_lookup(spark, folder))


def fleet_monthly_co2(spark: SparkSession, folder: str) -> DataFrame:
    """Total CO2 kilograms per fleet and pickup month of the clean 2024 trips."""
    return reports.monthly_totals(warehouse_for(spark, folder).trips())


def incremental_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow clean table built from the first delivery, then the late delivery merged in."""
    stages = StageTables.of_job(spark, "incremental", folder)
    first = read_table(spark, folder, "yellow_tripdata")
    late = read_table(spark, folder, "yellow_tripdata_late")
    # The yellow raw layout stores passenger counts as DOUBLE (the late delivery's type).
    first = first.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    cols = resolve_columns(first, "yellow_tripdata")
    # Laid out by pickup month and bucketed by row, so a merge reads only the months
    # that a delivery touches, and moves none of their trips.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_hashed_table(stages, "yellow_clean", cleaning.clean_trips(first, cols), cols.pickup, buckets)
    merged = merge_new_rows(stages, "yellow_clean", late, buckets=buckets)
    return merged.drop(*MONTH_PARTITIONS, ROW_HASH)


def append_trip_file(spark: SparkSession, folder: str) -> DataFrame:
    """A yellow raw table holding the first delivery, with the late delivery appended in its types."""
    stages = StageTables.fresh(spark, "append")
    stages.replace("yellow_trips", read_table(spark, folder, "yellow_tripdata"))
    return stages.append("yellow_trips", read_table(spark, folder, "yellow_tripdata_late"))


def replace_stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """A name first holding yellow raw rows, then green clean rows written twice; what reads back."""
    stages = StageTables.fresh(spark, "replace")
    stages.replace("stage", read_table(spark, folder, "yellow_tripdata"))
    green = read_table(spark, folder, "green_tripdata")
    green_clean = cleaning.clean_trips(green, resolve_columns(green, "green_tripdata"))
    stages.replace("stage", green_clean)
    table = stages.replace("stage", green_clean)
    old = sum(1 for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "airport_fee") if c in table.columns)
    return table.agg(F.count(F.lit(1)).alias("rows_read")).select(
        "rows_read",
        F.lit(len(table.columns)).cast("long").alias("columns_read"),
        F.lit(old).cast("long").alias("old_columns_left"),
    )


def clean_trips_multi_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips of 2015-2024 per fleet, counted by pickup year."""
    wh = warehouse_for(spark, folder)
    parts = []
    for fleet in FLEETS:
        clean = wh.clean(fleet, MULTI_YEAR)
        if clean is None:
            continue
        cols = resolve_columns(clean, fleet.name)
        parts.append(
            clean.groupBy(pickup_year(cols.pickup).alias("pickup_year"))
            .agg(F.count(F.lit(1)).alias("clean_rows"))
            .select(F.lit(fleet.vehicle_type).alias("vehicle_type"), "pickup_year", "clean_rows")
        )
    return _union(parts)


def clean_trips_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips written per fleet partitioned by pickup year and month; rows per partition read back."""
    stages = StageTables.of_job(spark, "partitioned", folder)
    parts = []
    for fleet, raw, cols in _fleets_raw(spark, folder):
        clean = cleaning.clean_trips(raw, cols).withColumns(
            {"pickup_year": pickup_year(cols.pickup), "pickup_month": month_of_year(cols.pickup)}
        )
        # Group rows of one month into few tasks so each writes few files; adaptive
        # execution splits a month that is too large (a busy month must not land
        # in a single task), which a plain repartition by month would not.
        clean = clean.hint("rebalance", "pickup_year", "pickup_month")
        table = stages.replace(f"{fleet.name}_clean", clean, partition_by=["pickup_year", "pickup_month"])
        parts.append(
            table.groupBy("pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(fleet.vehicle_type).alias("vehicle_type"),
                F.col("pickup_year").cast("long").alias("pickup_year"),
                F.col("pickup_month").cast("long").alias("pickup_month"),
                "rows",
            )
        )
    return _union(parts)


# ---- sources -----------------------------------------------------------------


def scan_trip_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the green delivery as stored."""
    return read_table(spark, folder, "green_tripdata")


def union_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both yellow deliveries stacked by name ignoring case, passenger counts widened to DOUBLE."""
    return stack_deliveries(read_table(spark, folder, "yellow_tripdata"), read_table(spark, folder, "yellow_tripdata_late"))


def table_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Which of yellow_transformed and green_transformed exist after enriching yellow only."""
    stages = StageTables.fresh(spark, "catalog")
    pipeline = EmissionsPipeline(spark, stages, fleets=(YELLOW,))
    pipeline.enrich(read_lookup(spark, folder), {YELLOW.name: read_fleet_raw(spark, folder, YELLOW)})
    names = ["yellow_transformed", "green_transformed"]
    rows = [(n, stages.exists(n)) for n in names]
    return spark.createDataFrame(rows, "table_name STRING, present BOOLEAN")


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column-by-column comparison of the two yellow deliveries' layouts."""
    return schema_drift(spark, read_table(spark, folder, "yellow_tripdata"), read_table(spark, folder, "yellow_tripdata_late"))


# ---- columns, filters and lookup -----------------------------------------------


def role_columns_of_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup, dropoff, passenger and distance columns of each delivered trip table."""
    rows = []
    for table in ("yellow_tripdata", "yellow_tripdata_late", "green_tripdata"):
        cols = resolve_columns(read_table(spark, folder, table), table)
        rows.extend((table, role, col) for role, col in cols.as_dict().items())
    return spark.createDataFrame(rows, "table_name STRING, role STRING, column_name STRING")


def tag_vehicle_type(spark: SparkSession, folder: str) -> DataFrame:
    """Every green trip with all its columns plus ``vehicle_type``."""
    return tag_expr(read_table(spark, folder, "green_tripdata"), GREEN.vehicle_type)


def _yellow_filtered(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    df = read_table(spark, folder, "yellow_tripdata")
    return df.where(cleaning.rule_checks(resolve_columns(df, "yellow_tripdata"))[rule])


def filter_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips with at least one passenger."""
    return _yellow_filtered(spark, folder, "passengers")


def filter_min_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips with a positive distance."""
    return _yellow_filtered(spark, folder, "min_distance")


def filter_max_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips of at most 100 miles."""
    return _yellow_filtered(spark, folder, "max_distance")


def filter_max_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips lasting at most one day in whole-second boundaries."""
    return _yellow_filtered(spark, folder, "duration")


def filter_pickup_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips picked up in calendar 2024."""
    return _yellow_filtered(spark, folder, "pickup_year")


def filter_lookup_key(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows whose key is exactly 'yellow_taxi'."""
    return lookup_rows(read_lookup(spark, folder), YELLOW.vehicle_type)


def lookup_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """The single CO2 factor of each fleet's vehicle type; fails when a key has several rows."""
    lookup = read_lookup(spark, folder)
    keys = spark.createDataFrame([(v,) for v in VEHICLE_TYPES], "vehicle_type STRING")
    parts = [
        keys.where(F.col("vehicle_type") == v).select(
            "vehicle_type", lookup_factor(lookup, v).alias("co2_grams_per_mile")
        )
        for v in VEHICLE_TYPES
    ]
    return _union(parts)


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every green trip paired with each lookup row of 'green_taxi'."""
    green = read_table(spark, folder, "green_tripdata").select("lpep_pickup_datetime", "trip_distance")
    return lookup_join_op(green, read_lookup(spark, folder), GREEN.vehicle_type).select(
        "lpep_pickup_datetime", "trip_distance", "vehicle_type", "co2_grams_per_mile"
    )


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row of the first yellow delivery once."""
    return cleaning.dedupe_rows(read_table(spark, folder, "yellow_tripdata"))


# ---- counts and checks -----------------------------------------------------------


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every delivered table."""
    tables = ("yellow_tripdata", "yellow_tripdata_late", "green_tripdata", "vehicle_emissions")
    return _union(
        [quality.row_count(read_table(spark, folder, t)).select(F.lit(t).alias("table_name"), "rows") for t in tables]
    )


def raw_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per fleet breaking each cleaning rule, plus extra copies of repeated rows."""
    return _union(
        [
            quality.rule_violations(raw, cols).select(F.lit(fleet.vehicle_type).alias("vehicle_type"), "rule", "rows")
            for fleet, raw, cols in _fleets_raw(spark, folder)
        ]
    )


def clean_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after cleaning per fleet, and how many cleaning removed."""
    wh = warehouse_for(spark, folder)
    parts = []
    for fleet, raw, cols in _fleets_raw(spark, folder):
        s = clean_summary(raw, wh.clean(fleet), cols, fleet.vehicle_type)
        parts.append(s.select("vehicle_type", "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("removed")))
    return _union(parts)


def clean_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The four leftover checks on raw and on clean trips of each fleet."""
    wh = warehouse_for(spark, folder)
    parts = []
    for fleet, raw, cols in _fleets_raw(spark, folder):
        for stage, df in (("raw", raw), ("clean", wh.clean(fleet))):
            parts.append(
                quality.leftover_checks(df, cols).select(
                    F.lit(fleet.vehicle_type).alias("vehicle_type"), F.lit(stage).alias("stage"), "check", "rows"
                )
            )
    return _union(parts)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """ISO weeks outside 0-52 in each fleet's joined enrichment, with their trip counts."""
    trips = warehouse_for(spark, folder).trips(joined=True)
    return quality.accepted_values_failures(trips, "week_of_year", quality.ACCEPTED_WEEKS, ["vehicle_type"])


def check_week_range_multi_year(spark: SparkSession, folder: str) -> DataFrame:
    """The 0-52 week test over 2015-2024 trips enriched with ISO weeks."""
    trips = warehouse_for(spark, folder).trips(MULTI_YEAR, joined=True)
    return quality.accepted_values_failures(trips, "week_of_year", quality.ACCEPTED_WEEKS, ["vehicle_type"])


def approx_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows and an estimate (within a few percent) of distinct raw rows, per fleet."""
    parts = []
    for fleet, raw, _ in _fleets_raw(spark, folder):
        parts.append(
            quality.approx_distinct_rows(raw).select(
                F.lit(fleet.vehicle_type).alias("vehicle_type"), "raw_rows", "distinct_estimate"
            )
        )
    return _union(parts)


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips failing at least one cleaning rule, with the rules they fail; written per fleet."""
    stages = StageTables.fresh(spark, "quarantine")
    parts = []
    for fleet, raw, cols in _fleets_raw(spark, folder):
        table = stages.replace(f"{fleet.name}_quarantine", cleaning.quarantine(raw, cols))
        parts.append(
            standardize(table, cols).select(
                F.lit(fleet.vehicle_type).alias("vehicle_type"),
                "pickup_ts",
                "dropoff_ts",
                F.col("passenger_count").cast("double").alias("passenger_count"),
                "trip_distance",
                "failed_rules",
            )
        )
    return _union(parts)


def clean_audit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean trip counts per fleet and pickup year-month."""
    wh = warehouse_for(spark, folder)
    parts = []
    for fleet, raw, cols in _fleets_raw(spark, folder):
        clean = wh.clean(fleet)
        ym = [pickup_year(cols.pickup).alias("pickup_year"), month_of_year(cols.pickup).alias("pickup_month")]
        r = raw.select(*ym, F.lit(1).alias("raw"), F.lit(0).alias("cln"))
        c = clean.select(*ym, F.lit(0).alias("raw"), F.lit(1).alias("cln"))
        parts.append(
            r.unionByName(c)
            .groupBy("pickup_year", "pickup_month")
            .agg(F.sum("raw").cast("long").alias("raw_rows"), F.sum("cln").cast("long").alias("clean_rows"))
            .select(F.lit(fleet.vehicle_type).alias("vehicle_type"), "pickup_year", "pickup_month", "raw_rows", "clean_rows")
        )
    return _union(parts)


# ---- per-trip expressions ----------------------------------------------------------


def duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow pickup, dropoff and whole-second boundaries crossed between them."""
    df = read_table(spark, folder, "yellow_tripdata")
    return df.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        duration_expr("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration_s"),
    )


def trip_co2_kgs(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 kilograms of every green trip from the green factor."""
    green = read_table(spark, folder, "green_tripdata")
    factor = lookup_factor(read_lookup(spark, folder), GREEN.vehicle_type)
    return green.select("trip_distance", trip_co2_expr(F.col("trip_distance"), factor).alias("trip_co2_kgs"))


def avg_mph(spark: SparkSession, folder: str) -> DataFrame:
    """Average speed of every yellow trip; NULL without a positive duration."""
    df = read_table(spark, folder, "yellow_tripdata")
    dur = duration_expr("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return df.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        avg_mph_expr(F.col("trip_distance"), dur).alias("avg_mph"),
    )


def trip_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup year, month, ISO week, zero-based week, weekday and hour of every yellow trip."""
    ts = "tpep_pickup_datetime"
    return read_table(spark, folder, "yellow_tripdata").select(
        ts,
        pickup_year(ts).alias("pickup_year"),
        month_of_year(ts).alias("month_of_year"),
        week_iso(ts).alias("week_iso"),
        week_of_year(ts, 0).alias("week_zero_based"),
        day_of_week(ts).alias("day_of_week"),
        hour_of_day(ts).alias("hour_of_day"),
    )


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report labels of the hour, weekday and month values found among enriched trips."""
    trips = warehouse_for(spark, folder).trips()
    kinds = trips.select(
        F.expr("stack(3, 'hour', hour_of_day, 'day', day_of_week, 'month', month_of_year) AS (kind, period)")
    ).distinct()
    return kinds.select("kind", "period", period_label(F.col("kind"), F.col("period")).alias("label"))


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Report text of the emissions report: kilograms to 4 decimals, miles to 2."""
    return reports.format_report(emissions_report(spark, folder))


# ---- reports -------------------------------------------------------------------------


def avg_co2_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2 per trip and trip count per fleet, kind (hour, day, week, month) and period."""
    return reports.period_means(warehouse_for(spark, folder).trips())


def largest_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each fleet's highest-CO2 trip: kilograms and miles (longer trip on ties)."""
    return reports.largest_trip(warehouse_for(spark, folder).trips()).drop("n")


def rank_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of each fleet and kind ranked heaviest first."""
    return reports.rank_periods(reports.period_means(warehouse_for(spark, folder).trips()))


def _heaviest_lightest(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    means = reports.period_means(warehouse_for(spark, folder).trips(), [kind])
    return reports.extremes_wide(means).drop("kind")


def heaviest_lightest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet, the pickup hour with the highest and the lowest mean CO2 per trip."""
    return _heaviest_lightest(spark, folder, "hour")


def heaviest_lightest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet, the weekday with the highest and the lowest mean CO2 per trip."""
    return _heaviest_lightest(spark, folder, "day")


def heaviest_lightest_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet, the week (0-52) with the highest and the lowest mean CO2 per trip."""
    return _heaviest_lightest(spark, folder, "week")


def heaviest_lightest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet, the month with the highest and the lowest mean CO2 per trip."""
    return _heaviest_lightest(spark, folder, "month")


def emissions_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Heaviest and lightest period per fleet and kind, labelled."""
    return reports.extremes_long(reports.period_means(warehouse_for(spark, folder).trips()))


def emissions_report_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """The emissions report over the joined enrichment, whose weeks are ISO weeks 1-53."""
    return reports.report_rows(warehouse_for(spark, folder).trips(joined=True))


def emissions_extremes_multi_year(spark: SparkSession, folder: str) -> DataFrame:
    """Heaviest and lightest periods per fleet over all 2015-2024 trips, periods pooled over years."""
    return reports.extremes_long(reports.period_means(warehouse_for(spark, folder).trips(MULTI_YEAR)))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly CO2 totals of both fleets in one labelled series."""
    return reports.monthly_series(warehouse_for(spark, folder).trips())


def monthly_series_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly CO2 totals with one column per fleet."""
    return reports.monthly_series_wide(warehouse_for(spark, folder).trips(), VEHICLE_TYPES)


def monthly_series_multi_year(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 totals and trips per fleet, pickup year and month over 2015-2024."""
    trips = warehouse_for(spark, folder).trips(MULTI_YEAR)
    return trips.groupBy(
        "vehicle_type", pickup_year("pickup_ts").alias("pickup_year"), F.col("month_of_year").alias("month")
    ).agg(reports.exact_sum(F.col("trip_co2_kgs")).alias("total_co2_kg"), F.count(F.lit(1)).alias("trips"))


def largest_trip_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each fleet's highest-CO2 trip in every month, with its miles and the month's trip count."""
    trips = warehouse_for(spark, folder).trips().withColumnRenamed("month_of_year", "month")
    return reports.largest_trip(trips, ["month"])


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 total and trip count per fleet and pickup date."""
    return reports.daily_totals(warehouse_for(spark, folder).trips())


def hour_day_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2 per trip and trip count per fleet, weekday and hour."""
    return reports.hour_day_matrix(warehouse_for(spark, folder).trips())


def avg_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed per fleet and pickup hour over trips with a positive duration."""
    return reports.avg_speed_by_hour(warehouse_for(spark, folder).trips())



# ---- jobs that take a prepared input ---------------------------------------------------


def co2_not_null_test(spark: SparkSession, folder: str, lookup: DataFrame) -> DataFrame:
    """Per fleet: enriched ``rows``, ``failures`` with NULL CO2 and ``passed``, enriching with ``lookup``."""
    pipeline = EmissionsPipeline(spark, StageTables.of_job(spark, "not-null", folder))
    pipeline.enrich(lookup, {f.name: read_fleet_raw(spark, folder, f) for f in FLEETS})
    trips = pipeline.enriched()
    return quality.not_null_failures(trips, "trip_co2_kgs", ["vehicle_type"]).select(
        "vehicle_type", "rows", "failures", (F.col("failures") == 0).alias("passed")
    )


def load_lookup(spark: SparkSession, csv_path: str, stages: StageTables | None = None) -> DataFrame:
    """Read the lookup CSV with declared types into a ``vehicle_emissions`` table; returns the table.

    Its number of rows is logged, and stored as ``lookup_rows``. A rerun with the same ``stages`` replaces both.
    """
    stages = stages or StageTables.of_job(spark, "lookup", csv_path)
    table = stages.replace("vehicle_emissions", read_lookup_csv(spark, csv_path))
    log_rows("vehicle_emissions", stages.replace("lookup_rows", quality.row_count(table)))
    return table


def scan_monthly(spark: SparkSession, folder: str, fleet: str = "yellow", year: int = 2024) -> DataFrame:
    """A fleet's twelve monthly files of one year from ``folder``; fails when a month is missing."""
    return read_monthly_files(spark, folder, fleet, year)


def zone_monthly_co2(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 total and trip count per fleet, pickup zone and month of the clean 2024 trips.

    Pickup zones are heavily skewed (one airport zone holds about a tenth of
    all trips); the partial aggregate folds each zone's trips inside every
    task before the shuffle, so the hot zone costs one row per task.
    """
    wh = warehouse_for(spark, folder)
    parts = []
    for fleet in FLEETS:
        enriched = wh.enriched(fleet)
        if enriched is not None:
            parts.append(enriched.select("vehicle_type", "pu_location_id", "month_of_year", "trip_co2_kgs"))
    return (
        _union(parts)
        .groupBy("vehicle_type", "pu_location_id", F.col("month_of_year").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), reports.exact_sum(F.col("trip_co2_kgs")).alias("total_co2_kg"))
    )


def zone_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet, the pickup zones with the highest and lowest mean CO2 per trip, of those with 30 trips or more."""
    wh = warehouse_for(spark, folder)
    found = [t for t in (wh.enriched(f) for f in FLEETS) if t is not None]
    trips = _union([t.select("vehicle_type", "pu_location_id", "trip_co2_kgs") for t in found])
    return reports.zone_extremes(trips, read_table(spark, folder, "taxi_zones"))


def fleet_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 totals per fleet, year and month of 2015-2024, history included, beside those of the year before."""
    wh = warehouse_for(spark, folder)
    found = [t for t in (wh.enriched(f, MULTI_YEAR, history=True) for f in FLEETS) if t is not None]
    totals = reports.totals_by_year(_union([t.select("vehicle_type", "pickup_ts", "trip_co2_kgs") for t in found])).drop("trips")
    before = totals.select("vehicle_type", (F.col("pickup_year") + 1).alias("pickup_year"), "month", F.col("total_co2_kg").alias("previous_year_kg"))
    return totals.join(before, ["vehicle_type", "pickup_year", "month"], "left")


def run_monthly_files(
    spark: SparkSession,
    folder: str,
    lookup: DataFrame,
    first_year: int = 2015,
    last_year: int = 2024,
    stages: StageTables | None = None,
) -> DataFrame:
    """Load, clean, enrich and report from each fleet's monthly files; CO2 totals per fleet, year and month.

    ``folder`` holds ``{fleet}_tripdata_YYYY-MM.parquet`` for every month of
    the years; the run fails if one is missing. The stage tables, the counts
    (``run_summary``) and the report over all years (``report``) stay as
    tables; a rerun replaces them. By default they belong to ``folder``.
    """
    rules = CleaningRules(first_year=first_year, last_year=last_year)
    pipeline = EmissionsPipeline(spark, stages or StageTables.of_job(spark, "monthly-files", folder), rules)
    raw = {f.name: read_monthly_range(spark, folder, f.name, first_year, last_year) for f in FLEETS}
    pipeline.stages.replace("report", pipeline.run(raw, lookup))
    return reports.totals_by_year(pipeline.enriched())
