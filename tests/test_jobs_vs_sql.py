"""Every job with reference SQL gives the SQL's rows, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same
from table_folders import data_dir

from tripcarbon.plans import jobs
from tripcarbon.plans.reference_sql import BY_JOB

# Jobs whose input is derived first (CSV lookup, monthly files, landing folder) are checked elsewhere.
DERIVED_INPUT = {
    "load_emissions_lookup",
    "scan_monthly_files",
    "check_not_null",
    "ingest_new_trip_files",
    "stream_clean_trips",
    "stream_monthly_totals",
    "stream_emissions_extremes",
}
NAMES = sorted(n for n in BY_JOB if n not in DERIVED_INPUT)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, path), path, BY_JOB[name])


def test_check_not_null_with_lookup_lacking_green(spark):
    from pyspark.sql import functions as F

    from tripcarbon.plans.fleets import read_lookup

    path = data_dir("sf0.01")
    lookup = read_lookup(spark, path).where(F.col("vehicle_type") != "green_taxi")
    got = {r.vehicle_type: (r.failures == r.rows, r.passed) for r in jobs.co2_not_null_test(spark, path, lookup).collect()}
    assert got == {"green_taxi": (True, False), "yellow_taxi": (False, True)}


def test_approx_distinct_within_five_percent(spark):
    from compare import duckdb_rows

    path = data_dir("sf0.01")
    est = {r.vehicle_type: r.distinct_estimate for r in jobs.approx_distinct_trips(spark, path).collect()}
    _, rows = duckdb_rows(
        path,
        "SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM (SELECT * FROM yellow_tripdata "
        "UNION ALL BY NAME SELECT * FROM yellow_tripdata_late))), "
        "(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM green_tripdata))",
    )
    exact_y, exact_g = rows[0]
    assert abs(est["yellow_taxi"] - exact_y) / exact_y < 0.05
    assert abs(est["green_taxi"] - exact_g) / exact_g < 0.05


def test_resolve_columns_job(spark):
    got = {(r.table_name, r.role): r.column_name for r in jobs.role_columns_of_deliveries(spark, data_dir("sf0.001")).collect()}
    assert got[("yellow_tripdata_late", "pickup")] == "TPEP_PICKUP_DATETIME"
    assert got[("green_tripdata", "dropoff")] == "lpep_dropoff_datetime"
    assert len(got) == 12


def test_end_to_end_rerun_gives_same_rows(spark):
    path = data_dir("sf0.001")
    a = sorted(map(tuple, jobs.emissions_end_to_end(spark, path).collect()))
    b = sorted(map(tuple, jobs.emissions_end_to_end(spark, path).collect()))
    assert a == b and len(a) == 18
