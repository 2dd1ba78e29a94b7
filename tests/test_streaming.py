"""Streaming ingest and the clean stream on hand-made landing files (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from edge_rows import edge_trips, lookup
from pyspark.sql import functions as F

from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.sources.tables import new_stage_folder
from tripcarbon.streaming.hours import HourlyTotals
from tripcarbon.streaming.trips import CleanTripStream, ingest_new_files, period_sums


def _land(trips, folder, name, cond):
    trips.where(cond).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_survives_restart_and_adds_nothing_on_rerun(spark):
    trips = edge_trips(spark)
    landing, work = new_stage_folder(spark, "landing-test"), new_stage_folder(spark, "ingest-test")
    pattern = f"{landing}/*/*.parquet"
    _land(trips, landing, "a", F.col("id") <= 8)
    first = ingest_new_files(spark, pattern, trips.schema, f"{work}/raw", f"{work}/cp", 1).count()
    _land(trips, landing, "b", F.col("id") > 8)
    _land(trips, landing, "c", F.col("id") == 1)  # a repeated file content stays repeated
    second = ingest_new_files(spark, pattern, trips.schema, f"{work}/raw", f"{work}/cp", 1).count()
    third = ingest_new_files(spark, pattern, trips.schema, f"{work}/raw", f"{work}/cp", 1).count()
    assert first == 9
    assert second == third == trips.count() + 2


def test_clean_stream_equals_batch_cleaning_and_batches_rerun_idempotently(spark):
    trips = edge_trips(spark)
    cols = resolve_columns(trips)
    landing = new_stage_folder(spark, "landing-test")
    pattern = f"{landing}/*/*.parquet"
    stream = CleanTripStream(spark, new_stage_folder(spark, "stream-test"), trips.schema, lookup(spark), "yellow_taxi")
    _land(trips, landing, "a", F.col("id") <= 7)
    stream.run(pattern)
    _land(trips, landing, "b", F.col("id") >= 2)  # overlaps the first file
    stream.run(pattern)
    stream.run(pattern)
    want = sorted(map(tuple, clean_trips(trips, cols).collect()))
    assert sorted(map(tuple, stream.clean_table().collect())) == want

    # A micro-batch that runs again after a failure writes the same rows again, never twice.
    again = trips.where(F.col("id") >= 2)
    stream._process(again, 1)
    stream._process(again, 1)
    assert sorted(map(tuple, stream.clean_table().collect())) == want

    monthly = {r.month: r.trips for r in stream.monthly_totals().collect()}
    assert sum(monthly.values()) == len(want)
    ext = {(r.kind, r.role): r.period for r in stream.extremes().collect()}
    assert ext[("hour", "heaviest")] == 23 and ext[("month", "lightest")] == 5


def test_a_delivery_of_many_files_is_cleaned_in_one_batch(spark):
    trips = edge_trips(spark)
    landing, work = new_stage_folder(spark, "landing-test"), new_stage_folder(spark, "stream-test")
    stream = CleanTripStream(spark, work, trips.schema, lookup(spark), "yellow_taxi")
    trips.repartition(4).write.parquet(f"{landing}/a")
    stream.run(f"{landing}/*/*.parquet")
    assert {r.batch for r in spark.read.parquet(stream.periods_path).select("batch").collect()} == {0}
    assert stream.clean_table().count() == clean_trips(trips, resolve_columns(trips)).count()


def test_trips_are_added_up_before_they_are_listed_by_kind_of_period(spark):
    # Made-up trips: hour, weekday, week and month of the pickup, and kilograms.
    rows = [(1, 2, 3, 4, 0.5), (1, 2, 3, 4, 0.25), (1, 6, 3, 4, None)]
    sums = period_sums(spark.createDataFrame(rows, "hour_of_day long, day_of_week long, week_of_year long, month_of_year long, trip_co2_kgs double"))
    found = {(r.kind, r.period): (r.n, r.co2_count, float(r.co2_sum or 0)) for r in sums.collect()}
    assert found == {("hour", 1): (3, 2, 0.75), ("week", 3): (3, 2, 0.75), ("month", 4): (3, 2, 0.75), ("day", 2): (2, 2, 0.75), ("day", 6): (1, 0, 0)}
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[max(plan.find("Generate"), plan.find("Expand")) :]


def test_late_trips_are_set_aside_and_hours_stay_final(spark):
    schema = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count long, trip_distance double, arrived date"
    day = lambda d, h=0: dt.datetime(2024, 1, d, h, 30)
    # Pickup and day of arrival. On the 5th, hours that ended by 05:30 on the 1st are closed: 72 hours before the latest pickup.
    rows = [(day(1), 1), (day(4, 5), 4), (day(1), 4), (day(1), 5), (day(1, 5), 5), (day(1, 4), 5)]
    rows = [(p, p, 1, 10.0, day(a).date()) for p, a in rows]
    expected = {day(1): (2, 1), day(4, 5): (1, 0), day(1, 5): (1, 0), day(1, 4): (0, 1)}
    landing, work = new_stage_folder(spark, "hours-landing"), new_stage_folder(spark, "hours-test")
    for arrived in (1, 4, 5):
        spark.createDataFrame([r for r in rows if r[4].day == arrived], schema).coalesce(1).write.parquet(f"{landing}/{arrived}")
        for _ in range(2):
            stream = HourlyTotals(spark, work, spark.createDataFrame([], schema).schema, lookup(spark), "yellow_taxi")
            stream.run(f"{landing}/*/*.parquet")
    found = {r.hour_start + dt.timedelta(minutes=30): r for r in stream.totals().collect()}
    assert {h: (r.trips, r.late_trips) for h, r in found.items()} == expected
    assert found[day(1, 4)].total_co2_kg is None and found[day(4, 5)].total_co2_kg > 0
    assert stream.late_trips().count() == 2
