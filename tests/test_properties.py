"""Laws that hold between jobs and against plain-Python versions of the expressions."""

from __future__ import annotations

import datetime as dt

from table_folders import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripcarbon.functions.time import day_of_week, duration_seconds, week_iso
from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.plans import jobs
from tripcarbon.plans.fleets import YELLOW, read_fleet_raw

EPOCH = dt.datetime(1970, 1, 1)

timestamps = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 12, 31))


def _floor_seconds(t: dt.datetime) -> int:
    delta = t - EPOCH
    return delta.days * 86400 + delta.seconds  # timedelta keeps microseconds apart, so this floors


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(timestamps, timestamps), min_size=1, max_size=40))
def test_duration_matches_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    got = [r[0] for r in df.select(duration_seconds("a", "b")).collect()]
    assert got == [_floor_seconds(b) - _floor_seconds(a) for a, b in pairs]


@settings(max_examples=15, deadline=None)
@given(st.lists(timestamps, min_size=1, max_size=40))
def test_weekday_and_iso_week_match_plain_python(spark, ts):
    df = spark.createDataFrame([(t,) for t in ts], "t TIMESTAMP_NTZ")
    got = [tuple(r) for r in df.select(day_of_week("t"), week_iso("t")).collect()]
    assert got == [((t.isoweekday() % 7), t.isocalendar()[1]) for t in ts]


def test_repartitioning_changes_nothing(spark):
    raw = read_fleet_raw(spark, data_dir("sf0.001"), YELLOW)
    cols = resolve_columns(raw)
    a = sorted(map(tuple, clean_trips(raw, cols).collect()))
    b = sorted(map(tuple, clean_trips(raw.repartition(7), cols).collect()))
    assert a == b


def test_joined_enrichment_differs_only_in_week(spark):
    folder = data_dir("sf0.001")
    scalar = jobs.enrich_trips(spark, folder).withColumn("week_of_year", F.col("week_of_year") + 1)
    joined = jobs.enrich_trips_joined(spark, folder)
    assert sorted(map(tuple, scalar.collect())) == sorted(map(tuple, joined.collect()))


def test_daily_totals_add_up_to_monthly(spark):
    folder = data_dir("sf0.001")
    daily = jobs.daily_totals(spark, folder).groupBy("vehicle_type", F.month("pickup_date").alias("month")).agg(
        F.sum("trips").alias("trips"), F.sum("total_co2_kg").alias("kg")
    )
    monthly = {(r.vehicle_type, r.month): r.total_co2_kg for r in jobs.fleet_monthly_co2(spark, folder).collect()}
    for r in daily.collect():
        assert abs(r.kg - monthly[(r.vehicle_type, r.month)]) < 1e-6


def test_clean_audit_sums_to_clean_counts(spark):
    folder = data_dir("sf0.001")
    audit = jobs.clean_audit_by_month(spark, folder).groupBy("vehicle_type").agg(
        F.sum("raw_rows").alias("before"), F.sum("clean_rows").alias("after")
    )
    counts = {r.vehicle_type: (r.rows_before, r.rows_after) for r in jobs.clean_counts(spark, folder).collect()}
    assert {r.vehicle_type: (r.before, r.after) for r in audit.collect()} == counts


def test_totals_are_bit_identical_under_repartitioning(spark):
    from tripcarbon.operators.reports import monthly_totals, period_means
    from tripcarbon.plans.warehouse import warehouse_for

    trips = warehouse_for(spark, data_dir("sf0.001")).trips()
    a = sorted(map(tuple, monthly_totals(trips).collect()))
    b = sorted(map(tuple, monthly_totals(trips.repartition(11)).collect()))
    assert a == b
    c = sorted(map(tuple, period_means(trips).collect()))
    d = sorted(map(tuple, period_means(trips.repartition(5)).collect()))
    assert c == d
