"""Stacking deliveries, monthly files, stage tables, merges and plan shape."""

from __future__ import annotations

import pytest
from table_folders import data_dir
from edge_rows import edge_trips
from pyspark.sql import functions as F

from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.merge import merge_new_rows
from tripcarbon.plans import jobs
from tripcarbon.sources.deliveries import (
    monthly_file_paths,
    read_monthly_files,
    schema_drift,
    stack_deliveries,
)
from tripcarbon.sources.tables import StageTables, new_stage_folder


def test_stack_widens_and_matches_names_ignoring_case(spark):
    a = spark.createDataFrame([(1, 2)], "vendor_id BIGINT, passenger_count BIGINT")
    b = spark.createDataFrame([(2.0, 3)], "PASSENGER_COUNT DOUBLE, VENDOR_ID BIGINT")
    out = stack_deliveries(a, b)
    assert out.columns == ["vendor_id", "passenger_count"]
    assert dict(out.dtypes)["passenger_count"] == "double"
    assert sorted(map(tuple, out.collect())) == [(1, 2.0), (3, 2.0)]


def test_schema_drift(spark):
    a = spark.createDataFrame([(1, 2)], "vendor_id BIGINT, passenger_count BIGINT")
    b = spark.createDataFrame([(2.0, 3, "x")], "PASSENGER_COUNT DOUBLE, VENDOR_ID BIGINT, extra STRING")
    got = {r.column_key: tuple(r)[1:] for r in schema_drift(spark, a, b).collect()}
    assert got == {
        "vendor_id": ("BIGINT", "BIGINT", False, False),
        "passenger_count": ("BIGINT", "DOUBLE", False, True),
        "extra": (None, "STRING", False, False),
    }


def test_missing_month_file_fails(spark):
    folder = new_stage_folder(spark, "months-test")
    trips = edge_trips(spark)
    for m, path in enumerate(monthly_file_paths(folder, "yellow", 2024), start=1):
        if m != 4:
            trips.where(F.month("tpep_pickup_datetime") == m).write.parquet(path)
    with pytest.raises(Exception):
        read_monthly_files(spark, folder, "yellow", 2024).count()


def test_stage_replace_drops_old_schema_and_append_keeps_types(spark):
    stages = StageTables.fresh(spark, "stage-test")
    stages.replace("t", spark.createDataFrame([(1, "a")], "x BIGINT, old STRING"))
    stages.replace("t", spark.createDataFrame([(2.5,)], "y DOUBLE"))
    assert stages.read("t").columns == ["y"]
    stages.replace("u", spark.createDataFrame([(1, 2)], "a BIGINT, b BIGINT"))
    out = stages.append("u", spark.createDataFrame([(4.0, 3)], "B DOUBLE, A BIGINT"))
    assert dict(out.dtypes) == {"a": "bigint", "b": "bigint"}
    assert sorted(map(tuple, out.collect())) == [(1, 2), (3, 4)]
    assert stages.exists("u") and not stages.exists("missing")


def test_merge_adds_only_new_clean_rows_and_is_idempotent(spark):
    trips = edge_trips(spark)
    cols = resolve_columns(trips)
    first, second = trips.where(F.col("id") <= 10), trips.where(F.col("id") >= 7)
    stages = StageTables.fresh(spark, "merge-test")
    stages.replace("clean", clean_trips(first, cols))
    merge_new_rows(stages, "clean", second)
    merged = sorted(map(tuple, stages.read("clean").collect()))
    assert merged == sorted(map(tuple, clean_trips(trips, cols).collect()))
    merge_new_rows(stages, "clean", second)
    assert stages.read("clean").count() == len(merged)


def test_year_range_is_pushed_to_the_scan(spark):
    folder = data_dir("sf0.001")
    plan = jobs.filter_pickup_year(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan.split("PushedFilters")[1][:400]


def test_reports_use_no_python_udf(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.emissions_report, jobs.fleet_monthly_co2, jobs.quarantine_rejected_trips):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_read_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    plan = jobs.fleet_monthly_co2(spark, folder)._jdf.queryExecution().executedPlan().toString()
    schemas = [seg.split("]")[0] for seg in plan.split("ReadSchema: struct<")[1:]]
    assert schemas and all("fare_amount" not in s for s in schemas)


def test_command_line_lists_every_folder_job():
    from tripcarbon.__main__ import job_names

    names = job_names()
    for expected in ("emissions_report", "fleet_monthly_co2", "clean_trips", "zone_monthly_co2"):
        assert expected in names
    assert "co2_not_null_test" not in names  # needs a prepared lookup, not just a folder


def test_merge_into_month_partitioned_table(spark):
    from tripcarbon.operators.merge import MONTH_PARTITIONS, with_month_partitions

    trips = edge_trips(spark)
    cols = resolve_columns(trips)
    stages = StageTables.fresh(spark, "merge-month-test")
    first = with_month_partitions(clean_trips(trips.where(F.col("id") <= 10), cols), cols.pickup)
    stages.replace("clean", first, partition_by=list(MONTH_PARTITIONS))
    merge_new_rows(stages, "clean", trips.where(F.col("id") >= 7))
    merge_new_rows(stages, "clean", trips.where(F.col("id") >= 7))
    got = sorted(map(tuple, stages.read("clean").drop(*MONTH_PARTITIONS).collect()))
    assert got == sorted(map(tuple, clean_trips(trips, cols).collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_collapses_repeats_before_the_shuffle(spark):
    from tripcarbon.plans.fleets import YELLOW, read_fleet_raw

    raw = read_fleet_raw(spark, data_dir("sf0.001"), YELLOW)
    plan = _plan(clean_trips(raw, resolve_columns(raw)))
    exchange = plan.index("Exchange hashpartitioning")
    assert "HashAggregate" in plan[exchange:]  # the partial aggregate sits below the shuffle


def test_largest_trip_does_not_sort_trips(spark):
    plan = _plan(jobs.largest_trip(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_monthly_range_reads_every_month_of_every_year(spark):
    from tripcarbon.sources.deliveries import read_monthly_range

    folder = new_stage_folder(spark, "months-range-test")
    trips = edge_trips(spark)
    for year in (2023, 2024):
        for m, path in enumerate(monthly_file_paths(folder, "yellow", year), start=1):
            trips.where((F.month("tpep_pickup_datetime") == m) & (F.year("tpep_pickup_datetime") == year)).write.parquet(path)
    assert read_monthly_range(spark, folder, "yellow", 2023, 2024).count() == trips.count()
    with pytest.raises(Exception):
        read_monthly_range(spark, folder, "yellow", 2023, 2025).count()
