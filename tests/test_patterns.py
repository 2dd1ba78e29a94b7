"""Jobs on how trips spread over time and place: against reference SQL, exact answers and hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from compare import assert_same, duckdb_rows
from table_folders import data_dir

from tripcarbon.operators.intervals import latest_before, near_repeats, under_way
from tripcarbon.plans import patterns
from tripcarbon.plans.patterns_sql import BY_JOB, ZONE_FLOWS
from tripcarbon.plans.studies_sql import _ALL_YEARS

DAY = dt.datetime(2024, 3, 9, 22, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_pattern_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same(getattr(patterns, name)(spark, path), path, BY_JOB[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_of_zones_solve_their_equations(spark, folder):
    path = data_dir(folder)
    _, flows = duckdb_rows(path, ZONE_FLOWS)
    found = {(r.vehicle_type, r.zone_id): r.score for r in patterns.zone_hubs(spark, path).collect()}
    expected = {}
    for fleet in {f[0] for f in flows if f[3]}:
        pairs = [f[1:] for f in flows if f[0] == fleet]
        zones = sorted({z for a, b, _ in pairs for z in (a, b)})
        shares = np.zeros((len(zones), len(zones)))
        for a, b, kg in pairs:
            shares[zones.index(a), zones.index(b)] = kg
        leaving = shares.sum(axis=1)
        shares[leaving == 0], leaving[leaving == 0] = 1, len(zones)
        matrix = np.eye(len(zones)) - 0.85 * (shares / leaving[:, None]).T
        for zone, score in zip(zones, np.linalg.solve(matrix, np.full(len(zones), 0.15 / len(zones))), strict=True):
            expected[fleet, zone] = score
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-6) for k in expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spans_are_answered_within_bounds(spark, folder):
    path = data_dir(folder)
    _, trips = duckdb_rows(path, f"{_ALL_YEARS} SELECT vehicle_type, year(pu) * 12 + month(pu) - 1, kg FROM trips")
    found = {(r.vehicle_type, r.last_month): r for r in patterns.stored_trip_summaries(spark, path).collect()}
    seen = set()
    for fleet in {t[0] for t in trips}:
        month, kg = np.array([t[1] for t in trips if t[0] == fleet]), np.array([t[2] or np.nan for t in trips if t[0] == fleet])
        for last in range(2015 * 12 + 11, 2025 * 12):
            inside = kg[(month <= last) & (month > last - 12)]
            if not len(inside):
                continue
            key = (fleet, dt.date(last // 12, last % 12 + 1, 1))
            seen.add(key)
            row = found[key]
            assert abs(row.trips - len(inside)) <= 0.05 * len(inside)
            for p, v in ((50, row.p50_kg), (90, row.p90_kg)):
                assert (inside < v).mean() <= (p + 1) / 100
                assert (inside <= v).mean() >= (p - 1) / 100
    assert seen == found.keys()


def test_minutes_of_intervals_across_midnight(spark):
    rows = [
        ("a", DAY, DAY + dt.timedelta(hours=27, seconds=30), 3.0),
        ("a", DAY, DAY, 1.0),
        ("a", DAY + dt.timedelta(minutes=1), DAY, None),
        ("a", DAY, None, 0.5),
        (None, DAY + dt.timedelta(seconds=59.5), DAY + dt.timedelta(seconds=60), None),
    ]
    schema = "who string, start timestamp_ntz, stop timestamp_ntz, kg double"
    found = under_way(spark.createDataFrame(rows, schema), ["who"], "start", "stop", "kg").collect()
    by_minute = {(r.who, r.minute_start): (r.n, r.amount) for r in found}
    minute = lambda m: DAY + dt.timedelta(minutes=m)
    share = 3.0 / (27 * 60 + 1)
    assert len(by_minute) == len(found) == 27 * 60 + 1 + 2
    assert by_minute["a", minute(0)] == (3, pytest.approx(share + 1.5))
    assert by_minute["a", minute(1)] == (2, pytest.approx(share))
    assert by_minute["a", minute(27 * 60)] == (1, pytest.approx(share))
    assert by_minute[None, minute(0)] == by_minute[None, minute(1)] == (1, None)


def test_latest_event_equals_a_search_through_all(spark):
    rng = random.Random(4)
    time = lambda: DAY + dt.timedelta(seconds=rng.choice([0, 3600, 7200, rng.randrange(400_000)]))
    asked = [(rng.randrange(3), time()) for _ in range(400)]
    events = [(rng.randrange(2), time()) for _ in range(60)]
    make = lambda rows: spark.createDataFrame(rows, "zone long, at timestamp_ntz").repartition(3)
    found = latest_before(make(asked), make(events), ["zone"], "at").collect()
    expected = [(z, t, max([e for k, e in events if k == z and e <= t], default=None)) for z, t in asked]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_near_repeats_equal_a_comparison_of_all_trips(spark):
    rng = random.Random(5)

    def trips(n):
        start = [DAY + dt.timedelta(milliseconds=rng.randrange(0, 400_000, 500)) for _ in range(n)]
        rows = [(1, s, s + dt.timedelta(seconds=rng.randrange(540, 660)), rng.randrange(2), 7, rng.randrange(100, 130) / 100) for s in start]
        return rows + rows[:5]

    schema = "vendor_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_location_id long, do_location_id long, trip_distance double"
    stored, delivered = trips(150), trips(80)
    near = lambda a, b, limit: abs((a - b).total_seconds()) <= limit
    expected = []
    for d in delivered:
        same = [s for s in stored if s[3] == d[3] and near(s[1], d[1], 60) and near(s[2], d[2], 60)]
        matches = sum(abs(round(s[5] * 100) - round(d[5] * 100)) <= 10 for s in same)
        expected += [(*d, matches)] if matches else []
    found = near_repeats(spark.createDataFrame(stored, schema), spark.createDataFrame(delivered, schema))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
