"""Merging a delivery into a table bucketed by row hash: results and plan. The rows are made up."""

from __future__ import annotations

from edge_rows import edge_trips
from pyspark.sql import functions as F

from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.merge import create_hashed_table, hashed_rows_not_in, merge_new_rows, shared_hashes, with_row_hash
from tripcarbon.sources.tables import StageTables


def same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_merges_equal_cleaning_everything_at_once(spark):
    trips = edge_trips(spark)
    cols = resolve_columns(trips)
    stages = StageTables.fresh(spark, "hashed-test")
    create_hashed_table(stages, "clean", clean_trips(trips.where("id <= 7"), cols), cols.pickup, 4)
    stored = lambda: stages.read("clean").select(*trips.columns)
    for _ in range(2):
        merge_new_rows(stages, "clean", trips.where("id >= 2"), buckets=4)
        same(stored(), clean_trips(trips, cols))


def test_stored_rows_are_not_moved(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stages = StageTables.fresh(spark, "hashed-test")
        rows = lambda n: with_row_hash(spark.range(n).select("id", F.when(F.col("id") % 2 == 0, F.lit(float("nan"))).alias("x")))
        stages.replace("rows", rows(100), bucket_by=(4, "row_hash"))
        found = hashed_rows_not_in(stages.read("rows"), rows(130).unionByName(rows(110)), 4)
        plan = found._jdf.queryExecution().executedPlan().toString()
        # Of each branch of the tree, the scan of the stored table must come before any exchange.
        scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
        assert "Bucketed: true" in scan
        assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM")
        assert sorted(r.id for r in found.collect()) == list(range(100, 130))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_stored_rows_are_looked_up_by_their_hashes_alone(spark):
    trips = lambda first, last: with_row_hash(spark.range(first, last).selectExpr("id", "id / 4 AS miles"))
    found = shared_hashes(trips(0, 50), trips(40, 60).union(trips(40, 45)))
    same(found, trips(40, 50).select("row_hash"))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [plan[n + 1] for n, line in enumerate(plan) if "Exchange" in line]
    assert shuffled and not any("miles#" in line.split("AS row_hash")[-1] for line in shuffled)
