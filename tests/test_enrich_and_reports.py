"""Lookup behaviour on bad lookups, and report order rules on ties and NULLs."""

from __future__ import annotations

import pytest
from edge_rows import edge_trips, lookup
from pyspark.sql import functions as F

from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import enrich_joined, enrich_with_factor
from tripcarbon.operators.reports import (
    extremes_long,
    extremes_wide,
    largest_trip,
    monthly_totals,
    period_means,
    rank_periods,
    report_rows,
)


def _clean(spark):
    trips = edge_trips(spark)
    cols = resolve_columns(trips)
    return clean_trips(trips, cols), cols


def test_missing_factor_gives_null_or_no_rows(spark):
    clean, cols = _clean(spark)
    lk = lookup(spark, [("green_taxi", 350)])
    scalar = enrich_with_factor(clean, cols, lk, "yellow_taxi")
    assert scalar.count() == 9
    assert scalar.where(F.col("trip_co2_kgs").isNull()).count() == 9
    assert enrich_joined(clean, cols, lk, "yellow_taxi").count() == 0


def test_repeated_factor_fails_or_multiplies(spark):
    clean, cols = _clean(spark)
    lk = lookup(spark, [("yellow_taxi", 380), ("yellow_taxi", 380)])
    with pytest.raises(Exception):
        enrich_with_factor(clean, cols, lk, "yellow_taxi").collect()
    assert enrich_joined(clean, cols, lk, "yellow_taxi").count() == 18


def test_key_is_case_sensitive(spark):
    clean, cols = _clean(spark)
    lk = lookup(spark, [("Yellow_Taxi", 999)])
    assert enrich_with_factor(clean, cols, lk, "yellow_taxi").where(F.col("trip_co2_kgs").isNotNull()).count() == 0


def test_edge_extremes(spark):
    clean, cols = _clean(spark)
    trips = enrich_with_factor(clean, cols, lookup(spark), "yellow_taxi", week_base=1)
    ext = {(r.kind, r.role): r.period for r in extremes_long(period_means(trips)).collect()}
    assert ext[("hour", "heaviest")] == 23 and ext[("hour", "lightest")] == 10
    assert ext[("day", "heaviest")] == 4 and ext[("day", "lightest")] == 3
    assert ext[("week", "heaviest")] == 9 and ext[("week", "lightest")] == 18
    assert ext[("month", "heaviest")] == 2 and ext[("month", "lightest")] == 5
    big = largest_trip(trips).first()
    assert (big.trip_co2_kgs, big.trip_distance) == (38.0, 100.0)


def test_ties_go_to_lower_period_and_null_means_rank_last(spark):
    means = spark.createDataFrame(
        [
            ("a", "hour", 5, 2.0, 1),
            ("a", "hour", 3, 2.0, 1),
            ("a", "hour", 7, 1.0, 1),
            ("a", "hour", 9, 1.0, 1),
            ("b", "hour", 4, None, 2),
            ("b", "hour", 2, None, 2),
            ("c", "day", 1, 5.0, 1),
            ("c", "day", 6, None, 1),
        ],
        "vehicle_type STRING, kind STRING, period BIGINT, mean_kg DOUBLE, n BIGINT",
    )
    w = {r.vehicle_type: (r.heaviest_period, r.lightest_period) for r in extremes_wide(means).collect()}
    assert w == {"a": (3, 7), "b": (2, 2), "c": (1, 6)}
    ranks = {(r.vehicle_type, r.period): r.rank_desc for r in rank_periods(means).collect()}
    assert [ranks[("a", p)] for p in (3, 5, 7, 9)] == [1, 2, 3, 4]
    assert ranks[("c", 6)] == 2


def test_largest_trip_ties_prefer_longer_distance(spark):
    trips = spark.createDataFrame(
        [("y", 3.8, 10.0), ("y", 3.8, 12.0), ("y", None, 50.0), ("g", None, 1.0)],
        "vehicle_type STRING, trip_co2_kgs DOUBLE, trip_distance DOUBLE",
    )
    got = {r.vehicle_type: (r.trip_co2_kgs, r.trip_distance) for r in largest_trip(trips).collect()}
    assert got == {"y": (3.8, 12.0), "g": (None, None)}


def test_no_trips_gives_no_report_rows(spark):
    clean, cols = _clean(spark)
    none = enrich_with_factor(clean.where(F.lit(False)), cols, lookup(spark), "yellow_taxi")
    assert report_rows(none).count() == 0


def test_monthly_totals_add_up(spark):
    clean, cols = _clean(spark)
    trips = enrich_with_factor(clean, cols, lookup(spark), "yellow_taxi")
    total = monthly_totals(trips).agg(F.sum("total_co2_kg")).first()[0]
    assert abs(total - trips.agg(F.sum("trip_co2_kgs")).first()[0]) < 1e-9


def test_week_53_fails_the_week_test_only_with_iso_weeks(spark):
    from tripcarbon.functions.time import week_of_year
    from tripcarbon.operators.quality import ACCEPTED_WEEKS, accepted_values_failures

    df = spark.sql("SELECT 'yellow_taxi' AS vehicle_type, TIMESTAMP_NTZ'2020-12-31 10:00:00' AS pickup_ts")
    iso = df.withColumn("week_of_year", week_of_year("pickup_ts", 1))
    zero = df.withColumn("week_of_year", week_of_year("pickup_ts", 0))
    got = [tuple(r) for r in accepted_values_failures(iso, "week_of_year", ACCEPTED_WEEKS, ["vehicle_type"]).collect()]
    assert got == [("yellow_taxi", 53, 1)]
    assert accepted_values_failures(zero, "week_of_year", ACCEPTED_WEEKS).count() == 0


def test_equal_means_tie_whatever_the_summation_order(spark):
    # Two periods whose trips have the same true mean; summed in double in
    # different orders they can differ in the last place.
    values = [0.1, 0.2, 0.3, 0.7, 1.19712, 2.5]
    rows = [("y", 1, v) for v in values] + [("y", 2, v) for v in reversed(values)]
    df = spark.createDataFrame(rows, "vehicle_type STRING, hour_of_day BIGINT, trip_co2_kgs DOUBLE").repartition(3)
    df = df.withColumns({"day_of_week": F.lit(0).cast("long"), "week_of_year": F.lit(0).cast("long"), "month_of_year": F.lit(1).cast("long")})
    means = period_means(df, ["hour"])
    got = {r.period: r.mean_kg for r in means.collect()}
    assert got[1] == got[2]
    w = extremes_wide(means).first()
    assert (w.heaviest_period, w.lightest_period) == (1, 1)
