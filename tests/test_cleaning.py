"""Cleaning rules, deduplication, quarantine and column resolution."""

from __future__ import annotations

import pytest
from edge_rows import edge_trips
from pyspark.sql import functions as F

from tripcarbon.operators.cleaning import (
    SLICES,
    CleaningRules,
    clean_trips,
    dedupe_rows,
    quarantine,
)
from tripcarbon.operators.columns import resolve_columns, standardize
from tripcarbon.operators.quality import leftover_checks, rule_violations


def test_rules_keep_exactly_the_edge_survivors(spark):
    trips = edge_trips(spark)
    clean = clean_trips(trips, resolve_columns(trips))
    assert sorted(r.id for r in clean.collect()) == [1, 2, 7, 9, 12, 13, 15, 16, 17]


def test_cleaning_is_idempotent(spark):
    trips = edge_trips(spark)
    cols = resolve_columns(trips)
    once = clean_trips(trips, cols)
    twice = clean_trips(once, cols)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_dedupe_treats_null_nan_and_signed_zero_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan"), 0.0), (1, None, float("nan"), -0.0), (1, None, 1.0, 0.0), (2, "a", None, None)],
        "a BIGINT, b STRING, c DOUBLE, d DOUBLE",
    )
    assert dedupe_rows(df).count() == 3


def test_quarantine_names_failed_rules_in_order(spark):
    trips = edge_trips(spark)
    q = {r.id: r.failed_rules for r in quarantine(trips, resolve_columns(trips)).collect()}
    assert q[3] == ["passengers"]
    assert q[4] == ["passengers"]
    assert q[6] == ["min_distance"]
    assert q[8] == ["max_distance"]
    assert q[11] == ["duration"]
    assert q[14] == ["pickup_year"]
    assert q[18] == ["duration"]
    assert q[19] == ["max_distance"]
    assert 1 not in q and 17 not in q
    assert quarantine(trips, resolve_columns(trips)).count() + trips.where(
        ~F.col("id").isin(list(q))
    ).count() == trips.count()


def test_leftover_checks_fire_on_raw_and_not_on_clean(spark):
    trips = edge_trips(spark)
    cols = resolve_columns(trips)
    raw = {r.check: r.rows for r in leftover_checks(trips, cols).collect()}
    clean = {r.check: r.rows for r in leftover_checks(clean_trips(trips, cols), cols).collect()}
    assert raw == {"Zero passengers": 1, "Zero distance": 1, "Too long distance": 2, "Too long duration": 2}
    assert set(clean.values()) == {0}


def test_rule_violations_count_copies(spark):
    trips = edge_trips(spark).drop("id")
    got = {r.rule: r.rows for r in rule_violations(trips, resolve_columns(trips)).collect()}
    assert got["extra_copies"] == 2  # rows 1 and 2 are equal once the id is dropped, and row 1 is doubled
    assert got["null_passengers"] == 1
    assert got["outside_2024"] == 1


def test_multi_year_rules(spark):
    trips = edge_trips(spark)
    rules = CleaningRules(first_year=2015, last_year=2024)
    kept = {r.id for r in clean_trips(trips, resolve_columns(trips), rules).collect()}
    assert 14 in kept


def test_resolve_ignores_case_and_prefers_tpep(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, None, 1, 2.0)],
        "ID BIGINT, LPEP_PICKUP_DATETIME TIMESTAMP_NTZ, TPEP_PICKUP_DATETIME TIMESTAMP_NTZ, "
        "tpep_dropoff_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, Passenger_Count BIGINT, TRIP_DISTANCE DOUBLE",
    )
    cols = resolve_columns(df)
    assert cols.as_dict() == {
        "pickup": "TPEP_PICKUP_DATETIME",
        "dropoff": "tpep_dropoff_datetime",
        "passengers": "Passenger_Count",
        "distance": "TRIP_DISTANCE",
    }
    assert "pickup_ts" in standardize(df, cols).columns


def test_missing_role_raises(spark):
    df = spark.createDataFrame([(1, 2.0)], "passenger_count BIGINT, trip_distance DOUBLE")
    with pytest.raises(ValueError):
        resolve_columns(df)


def test_distinct_estimate_counts_nan_and_signed_zero_copies_once(spark):
    from tripcarbon.operators.quality import approx_distinct_rows

    df = spark.createDataFrame(
        [(1, float("nan"), 0.0), (1, float("nan"), -0.0), (1, None, 0.0), (1, None, 0.0), (2, 1.5, 2.0)],
        "a BIGINT, b DOUBLE, c DOUBLE",
    )
    r = approx_distinct_rows(df).first()
    assert r.raw_rows == 5
    assert r.distinct_estimate == dedupe_rows(df).count() == 3


def test_a_task_holds_one_slice_of_the_rows_while_repeats_are_removed(spark):
    once = [(n, float(n), "a") for n in range(200)] + [(1, float("nan"), None), (2, 0.0, None)]
    df = spark.createDataFrame([*once, *once[::3], (1, float("nan"), None), (2, -0.0, None)], "id long, miles double, flag string")
    found = dedupe_rows(df)
    assert found.count() == len(once)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Each slice is picked out of the rows before any of them are collected.
    slices = plan.split("Exchange hashpartitioning")[1:]
    assert len(slices) == SLICES > 1
    assert all(0 <= part.find("HashAggregate") < part.find("xxhash64") for part in slices)


def test_no_task_gathers_rows_of_several_slices(spark):
    found = dedupe_rows(spark.range(1000).selectExpr("id", "id % 7 AS zone", "id / 2 AS miles", "'a' AS flag"))
    held = found.select("id", F.pmod(F.xxhash64("id", "zone", "miles"), F.lit(SLICES)).alias("slice"), F.spark_partition_id().alias("task"))
    by_task = held.groupBy("task").agg(F.countDistinct("slice").alias("slices"), F.count("id").alias("rows")).collect()
    assert sum(r.rows for r in by_task) == 1000
    assert {r.slices for r in by_task} == {1}
