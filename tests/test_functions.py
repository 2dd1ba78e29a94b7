"""Per-trip expressions on the edge rows, under more than one session time zone."""

from __future__ import annotations

import math

from edge_rows import EXPECTED, KEPT_IDS, edge_trips, lookup
from pyspark.sql import functions as F

from tripcarbon.functions import (
    avg_mph,
    day_label,
    day_of_week,
    duration_seconds,
    fixed_decimals,
    hour_label,
    hour_of_day,
    month_label,
    month_of_year,
    week_iso,
    week_of_year,
)
from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import enrich_with_factor


def test_edge_rows_enrich_the_same_in_every_zone(zoned_spark):
    trips = edge_trips(zoned_spark)
    cols = resolve_columns(trips)
    clean = clean_trips(trips, cols)
    assert clean.count() == 9
    out = enrich_with_factor(clean, cols, lookup(zoned_spark), "yellow_taxi", week_base=1).withColumn(
        "dur", duration_seconds("pickup_ts", "dropoff_ts")
    )
    got = {
        r.id: (r.dur, r.trip_co2_kgs, r.avg_mph, r.hour_of_day, r.day_of_week, r.week_of_year, r.month_of_year)
        for r in out.collect()
    }
    assert set(got) == KEPT_IDS
    for i, want in EXPECTED.items():
        g = got[i]
        assert g[0] == want[0], i
        assert math.isclose(g[1], want[1], rel_tol=1e-12), i
        if want[2] is None:
            assert g[2] is None, i
        else:
            assert math.isclose(g[2], want[2], rel_tol=1e-12), i
        assert g[3:] == want[3:], i
    total = out.agg(F.sum("trip_co2_kgs")).first()[0]
    assert math.isclose(total, 76.19, rel_tol=1e-9)


def test_duration_counts_second_boundaries(zoned_spark):
    df = zoned_spark.sql(
        "SELECT TIMESTAMP_NTZ'2024-05-01 10:00:00.9' a, TIMESTAMP_NTZ'2024-05-01 10:00:01.1' b "
        "UNION ALL SELECT TIMESTAMP_NTZ'2024-05-01 10:00:00.1', TIMESTAMP_NTZ'2024-05-01 10:00:00.9' "
        "UNION ALL SELECT TIMESTAMP_NTZ'1969-12-31 23:59:59.5', TIMESTAMP_NTZ'1970-01-01 00:00:00.2' "
        "UNION ALL SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00', TIMESTAMP_NTZ'2024-03-10 03:30:00' "
        "UNION ALL SELECT TIMESTAMP_NTZ'2024-05-01 10:00:05', TIMESTAMP_NTZ'2024-05-01 10:00:00.5' "
        "UNION ALL SELECT TIMESTAMP_NTZ'2024-05-01 10:00:05', CAST(NULL AS TIMESTAMP_NTZ)"
    )
    got = [r[0] for r in df.select(duration_seconds("a", "b")).collect()]
    assert got == [1, 0, 1, 3600, -5, None]


def test_speed_stays_double_and_guarded(spark):
    df = spark.createDataFrame([(1.0, 7), (1.0, 0), (1.0, -3), (float("nan"), 10), (None, 10)], "m DOUBLE, d BIGINT")
    got = [r[0] for r in df.select(avg_mph("m", "d")).collect()]
    assert math.isclose(got[0], 3600.0 / 7, rel_tol=1e-15)
    assert got[1] is None and got[2] is None
    assert math.isnan(got[3])
    assert got[4] is None


def test_calendar_parts(zoned_spark):
    df = zoned_spark.sql(
        "SELECT TIMESTAMP_NTZ'2024-12-30 08:00:00' t UNION ALL SELECT TIMESTAMP_NTZ'2021-01-01 00:00:00' "
        "UNION ALL SELECT TIMESTAMP_NTZ'2024-07-07 23:59:59'"
    )
    got = [
        tuple(r)
        for r in df.select(week_iso("t"), week_of_year("t", 0), day_of_week("t"), hour_of_day("t"), month_of_year("t")).collect()
    ]
    assert got == [(1, 0, 1, 8, 12), (53, 52, 5, 0, 1), (27, 26, 0, 23, 7)]


def test_labels(spark):
    df = spark.createDataFrame([(0,), (6,), (12,), (23,), (7,), (-1,)], "p BIGINT")
    got = [tuple(r) for r in df.select(hour_label("p"), day_label("p"), month_label("p")).collect()]
    assert got[0] == ("1", "Sun", "0")
    assert got[1] == ("7", "Sat", "Jun")
    assert got[2] == ("13", "12", "Dec")
    assert got[3] == ("24", "23", "23")
    assert got[4] == ("8", "7", "Jul")
    assert got[5] == ("24", "-1", "-1")


def test_fixed_decimals(spark):
    df = spark.createDataFrame([(12.3,), (-0.5,), (1234567.891234,), (None,)], "x DOUBLE")
    got = [r[0] for r in df.select(fixed_decimals("x", 4)).collect()]
    assert got == ["12.3000", "-0.5000", "1234567.8912", None]


def test_fixed_decimals_round_the_stored_value(spark):
    from random import Random

    from tripcarbon.functions.measures import fixed_decimals

    rng = Random(4)
    values = [36.85885, 0.00005, 0.00015, 0.5, 1.00005, -2.5, 0.0, 99.99995, 12345.67895]
    values += [rng.randrange(10**7) / 10**5 for _ in range(2000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", fixed_decimals("v", 4).alias("t"))
    assert all(r.t == f"{r.v:.4f}" for r in rows.collect())
