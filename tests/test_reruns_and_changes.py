"""Deliveries that change between reports, reruns that replace their tables, and zone extremes by hand."""

from __future__ import annotations

import pytest
from table_folders import data_dir
from pyspark.sql import functions as F

from tripcarbon.operators.enrich import lookup_join
from tripcarbon.operators.reports import largest_trip, period_means, zone_extremes
from tripcarbon.plans import jobs
from tripcarbon.plans.fleets import read_table
from tripcarbon.sources.tables import StageTables, new_stage_folder


def deliver(spark, folder, *tables):
    for table in tables:
        read_table(spark, data_dir("sf0.001"), table).write.parquet(f"{folder}/{table}.parquet")


def test_reports_follow_new_deliveries_and_cleaning_needs_no_lookup(spark):
    folder = new_stage_folder(spark, "changing")
    deliver(spark, folder, "yellow_tripdata", "green_tripdata")
    before = {r.vehicle_type: r.rows_after for r in jobs.clean_counts(spark, folder).collect()}
    deliver(spark, folder, "yellow_tripdata_late")
    after = {r.vehicle_type: r.rows_after for r in jobs.clean_counts(spark, folder).collect()}
    assert after["yellow_taxi"] > before["yellow_taxi"] and after["green_taxi"] == before["green_taxi"]


def test_late_delivery_alone_fails(spark):
    folder = new_stage_folder(spark, "late-only")
    deliver(spark, folder, "yellow_tripdata_late", "green_tripdata")
    with pytest.raises(FileNotFoundError):
        jobs.load_trips(spark, folder)


def test_rerun_leaves_no_more_tables(spark):
    folder = data_dir("sf0.001")
    count = lambda: (spark.sql("SHOW DATABASES").count())
    first = jobs.clean_trips(spark, folder).collect()
    databases = count()
    assert jobs.clean_trips(spark, folder).collect() == first
    assert count() == databases


@pytest.mark.parametrize("matches", [0, 1, 2])
def test_lookup_rows_multiply_trips(spark, matches):
    trips = spark.range(5).withColumnRenamed("id", "trip")
    rows = [("other", 1), *[("green_taxi", 100 + i) for i in range(matches)]]
    lookup = spark.createDataFrame(rows, "vehicle_type string, co2_grams_per_mile long")
    assert lookup_join(trips, lookup, "green_taxi").count() == 5 * matches


def made_up_trips(spark):
    rows = [("a", 1, 10.0, 5.0)] * 2 + [("a", 2, 90.0, 9.0)] + [("a", 3, 10.0, 7.0)] * 2 + [("a", 264, 99.0, 1.0)] * 2 + [("b", 1, None, 3.0)] * 2
    return spark.createDataFrame(rows, "vehicle_type string, pu_location_id long, trip_co2_kgs double, trip_distance double")


def test_zones_with_few_trips_cannot_win(spark):
    zones = spark.createDataFrame([(1, "x", "One")], "zone_id long, borough string, zone_name string")
    rows = {(r.vehicle_type, r.role): (r.zone_id, r.zone_name, r.mean_kg, r.n) for r in zone_extremes(made_up_trips(spark), zones, 2).collect()}
    assert rows[("a", "heaviest")] == (1, "One", 10.0, 2) == rows[("a", "lightest")]
    assert rows[("b", "heaviest")] == (1, "One", None, 2)


def test_largest_trip_shuffles_no_trips(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        found = largest_trip(made_up_trips(spark))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        assert sorted(map(tuple, found.collect())) == [("a", 99.0, 1.0, 7), ("b", None, None, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_means_of_equal_periods_tie(spark):
    rows = [("a", h, 1, 1, 1, kg) for h, kg in ((1, 0.1), (1, 0.2), (2, 0.2), (2, 0.1), (3, None))]
    trips = spark.createDataFrame(rows, "vehicle_type string, hour_of_day int, day_of_week int, week_of_year int, month_of_year int, trip_co2_kgs double")
    means = {r.period: r.mean_kg for r in period_means(trips, ["hour"]).orderBy(F.col("period")).collect()}
    assert means == {1: 0.15, 2: 0.15, 3: None}


def test_results_of_enriched_trips_stay_when_the_run_fails(spark):
    folder = new_stage_folder(spark, "results")
    deliver(spark, folder, "yellow_tripdata", "green_tripdata")
    lookup, green = read_table(spark, data_dir("sf0.001"), "vehicle_emissions"), F.col("vehicle_type") == "green_taxi"
    lookup.where(~green).write.parquet(f"{folder}/vehicle_emissions.parquet")
    stored = lambda: {(r.vehicle_type, r.test): (r.failures, r.passed) for r in StageTables.of_job(spark, "enriched-tests", folder).read("test_results").collect()}
    with pytest.raises(AssertionError):
        jobs.check_enriched_trips(spark, folder)
    clean = {r.vehicle_type: r.rows_after for r in jobs.clean_counts(spark, folder).collect()}
    assert len(stored()) == 4
    assert stored()["green_taxi", "not_null_trip_co2_kgs"] == (clean["green_taxi"], False)
    assert stored()["green_taxi", "accepted_values_week_of_year"] == (0, True)
    lookup.where(green).write.mode("append").parquet(f"{folder}/vehicle_emissions.parquet")
    assert sorted(map(tuple, jobs.check_enriched_trips(spark, folder).collect())) == sorted((*k, *v) for k, v in stored().items())
    assert all(v == (0, True) for v in stored().values())


def test_a_fleet_that_was_never_delivered_passes_its_tests(spark):
    folder = new_stage_folder(spark, "results")
    deliver(spark, folder, "yellow_tripdata", "vehicle_emissions")
    assert [r.failures for r in jobs.check_enriched_trips(spark, folder).collect()] == [0] * 4


def test_a_withdrawn_fleet_is_reported_no_more(spark):
    folder = new_stage_folder(spark, "withdrawn")
    deliver(spark, folder, "yellow_tripdata", "green_tripdata", "vehicle_emissions")
    fleets = lambda: {r.vehicle_type for r in jobs.emissions_end_to_end(spark, folder).collect()}
    assert fleets() == {"yellow_taxi", "green_taxi"}
    # Moved aside, as a fleet's owner would.
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    assert store.rename(path(f"{folder}/green_tripdata.parquet"), path(f"{folder}/withdrawn"))
    assert fleets() == {"yellow_taxi"}
    stages = StageTables.of_job(spark, "end-to-end", folder)
    assert not [n for n in ("trips", "clean", "transformed", "monthly") if stages.exists(f"green_{n}")]


def test_row_counts_are_reported_and_replaced(spark):
    folder = data_dir("sf0.001")
    for _ in range(2):
        trips = jobs.enrich_trips(spark, folder)
        counts = StageTables.of_job(spark, "enrich", folder).read("enriched_rows")
        expected = trips.groupBy("vehicle_type").count()
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))
    stages, csv = StageTables.fresh(spark, "lookup-test"), new_stage_folder(spark, "csv")
    lookup = read_table(spark, folder, "vehicle_emissions")
    for rows in (3, 2):
        lookup.limit(rows).write.mode("overwrite").option("header", True).csv(csv)
        assert jobs.load_lookup(spark, csv, stages).count() == stages.read("lookup_rows").first()[0] == rows
