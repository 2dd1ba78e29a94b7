"""Jobs over all years and closer looks at trips: against reference SQL and hand-made rows."""

from __future__ import annotations

import pytest
from compare import assert_same, duckdb_rows
from table_folders import data_dir
from pyspark.sql import functions as F

from tripcarbon.__main__ import all_jobs
from tripcarbon.plans.corrections import build_by_month, replace_month, totals_of_months
from tripcarbon.plans.fleets import YELLOW, read_lookup, read_table
from tripcarbon.plans.studies_sql import BY_JOB
from tripcarbon.sources.deliveries import monthly_file_paths, read_monthly_files
from tripcarbon.sources.tables import StageTables, new_stage_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_study_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same(all_jobs()[name](spark, path), path, BY_JOB[name])


def test_monthly_files_may_store_a_column_in_different_types(spark):
    folder = new_stage_folder(spark, "month-types-test")
    for month, path in enumerate(monthly_file_paths(folder, "yellow", 2024), start=1):
        kind = "double" if month == 5 else "bigint"
        spark.range(month).select(F.col("id").cast(kind).alias("passenger_count")).write.parquet(path)
    trips = read_monthly_files(spark, folder, "yellow", 2024)
    assert trips.schema["passenger_count"].dataType.simpleString() == "double"
    assert trips.count() == sum(range(1, 13))


def test_a_corrected_month_replaces_the_stored_one_only(spark):
    path = data_dir("sf0.001")
    lookup, late = read_lookup(spark, path), read_table(spark, path, "yellow_tripdata_late")
    stages = StageTables.fresh(spark, "corrections-test")
    build_by_month(stages, YELLOW, read_table(spark, path, "yellow_tripdata"), lookup)
    totals = lambda: {r.month: (r.trips, r.total_co2_kg) for r in totals_of_months(stages, YELLOW).collect()}
    files = lambda: {f for f in stages.read("yellow_clean").inputFiles() if "pickup_month=6/" not in f}
    before, others = totals(), files()
    for _ in range(2):
        replace_month(stages, YELLOW, late, lookup, 2024, 6)
        after = totals()
        assert {m: t for m, t in after.items() if m != 6} == {m: t for m, t in before.items() if m != 6}
        _, rows = duckdb_rows(
            path,
            "SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_tripdata_late WHERE passenger_count > 0 AND trip_distance > 0 "
            "AND trip_distance <= 100 AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 86400 "
            "AND year(tpep_pickup_datetime) = 2024 AND month(tpep_pickup_datetime) = 6)",
        )
        assert after[6][0] == rows[0][0] != before[6][0]
        assert files() == others
    replace_month(stages, YELLOW, late.limit(0), lookup, 2024, 6)
    assert 6 not in totals()
