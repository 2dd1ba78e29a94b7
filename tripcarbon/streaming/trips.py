"""Streaming jobs over a landing folder where trip files arrive one by one.

* ``ingest_new_files`` appends every newly landed file to a raw table
  exactly once. The file source remembers which files it has read in its
  checkpoint and the file sink commits each micro-batch in its own log, so
  a stop after any file followed by a restart neither loses nor repeats a
  file, and a rerun with nothing new adds nothing.

* ``CleanTripStream`` cleans trips as files land and keeps the clean table
  equal to cleaning everything received so far. The clean table itself is
  the record of trips already seen: each micro-batch keeps the rows that
  pass the cleaning rules, drops repeats inside the batch, and drops rows
  already stored by earlier batches (found by a hash of the whole row, see
  ``tripcarbon.operators.merge``). The rows a batch adds are written to the
  table's ``batch=<id>/pickup_ym=<yyyymm>`` folders, replacing them, and
  only folders of earlier batches and of the months the batch touches are
  compared against, so a batch that is run again after a failure writes the
  same rows again instead of adding them twice, and a batch of one month's
  files reads one month of history. This keeps no state in executor memory:
  the state is the table on shared storage, and it grows only with distinct
  clean trips.

  After writing its rows, the batch also writes small per-batch partial
  aggregates (CO2 sum, count and trips per report period, months among them),
  so monthly totals and the heaviest and lightest periods are kept up to
  date by summing a few rows per batch, never by rescanning the trips.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tripcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules, apply_rules
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import add_trip_measures, lookup_factor
from tripcarbon.operators.merge import ROW_HASH, hashed_rows_not_in, shared_hashes, with_row_hash
from tripcarbon.operators.reports import EXACT_KG, PERIOD_COLUMNS, extremes_long, mean_of
from tripcarbon.sources.tables import unsorted_partitions


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    table_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append files that landed since the last run to the raw table at ``table_path``.

    Runs until every file present at the start is ingested, then stops
    (``availableNow``); returns the raw table. Nothing is filtered and
    repeated rows stay repeated.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing_dir)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table_path)


def period_sums(trips: DataFrame) -> DataFrame:
    """Trips, CO2 values and their exact sum per report kind and period.

    Trips are added up by all periods at once, and only these few groups are expanded to one row per kind.
    """
    groups = trips.groupBy(*PERIOD_COLUMNS.values()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("trip_co2_kgs").alias("co2_count"),
        F.sum(F.col("trip_co2_kgs").cast(EXACT_KG)).alias("co2_sum"),
    )
    args = ", ".join(f"'{k}', {c}" for k, c in PERIOD_COLUMNS.items())
    rows = groups.select("n", "co2_count", "co2_sum", F.expr(f"stack({len(PERIOD_COLUMNS)}, {args}) AS (kind, period)"))
    return rows.groupBy("kind", "period").agg(*[F.sum(c).alias(c) for c in ("n", "co2_count", "co2_sum")])


class CleanTripStream:
    """Clean trips, monthly totals and period extremes of one fleet, kept up to date from a landing folder.

    ``folder`` (on shared storage) holds ``clean/``, ``periods/`` and the
    stream checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        lookup: DataFrame,
        vehicle_type: str,
        rules: CleaningRules = DEFAULT_RULES,
        week_base: int = 0,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.lookup = lookup
        self.vehicle_type = vehicle_type
        self.rules = rules
        self.week_base = week_base

    @property
    def clean_path(self) -> str:
        return f"{self.folder}/clean"

    @property
    def periods_path(self) -> str:
        return f"{self.folder}/periods"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"

    def _stored_before(self, batch_id: int, months: list[int]) -> DataFrame | None:
        """Clean rows of ``months`` written by batches before ``batch_id``; None before the first write.

        Both filters are on partition columns, so only the folders of those
        months are listed and read: a batch of one month's files probes one
        month of history, not the whole table.
        """
        stored_schema = StructType(
            [*self.schema.fields, StructField("batch", LongType()), StructField("pickup_ym", IntegerType())]
        )
        try:
            stored = self.spark.read.schema(stored_schema).parquet(self.clean_path)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return stored.where((F.col("batch") < batch_id) & F.col("pickup_ym").isin(months)).drop("batch", "pickup_ym")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        cols = resolve_columns(batch, "landed file")
        ym = (F.year(cols.pickup) * 100 + F.month(cols.pickup)).cast("int")
        passing = apply_rules(batch, cols, self.rules)
        # The calendar months a batch touches: at most a few dozen values.
        months = [r[0] for r in passing.select(ym).distinct().collect()]
        stored = self._stored_before(batch_id, months)
        hashed, shared = with_row_hash(passing), None
        if stored is None or stored.isEmpty():
            # A month may come as one file, which one task reads: dealt out first, its rows are compared by all.
            added = hashed.repartition(ROW_HASH).distinct()
        else:
            stored = with_row_hash(stored)
            # Kept and counted first, so that Spark knows their size: few hashes go to the stored trips, not these to them.
            shared = shared_hashes(stored, hashed).persist()
            shared.count()
            partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            added = hashed_rows_not_in(stored.join(shared, ROW_HASH, "left_semi"), hashed, partitions)
        try:
            with unsorted_partitions(added.sparkSession):
                (
                    added.drop(ROW_HASH)
                    .withColumn("pickup_ym", ym)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "static")
                    .partitionBy("pickup_ym")
                    .parquet(f"{self.clean_path}/batch={batch_id}")
                )
        finally:
            if shared is not None:
                shared.unpersist()

        fresh = self._batch_rows(batch_id)
        trips = add_trip_measures(
            fresh, cols, lookup_factor(self.lookup, self.vehicle_type), self.vehicle_type, self.week_base
        )
        period_sums(trips).write.mode("overwrite").parquet(f"{self.periods_path}/batch={batch_id}")

    def _batch_rows(self, batch_id: int) -> DataFrame:
        """The clean rows batch ``batch_id`` added (empty when it added none)."""
        try:
            rows = self.spark.read.parquet(f"{self.clean_path}/batch={batch_id}")
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return self.spark.createDataFrame([], self.schema)
            raise
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def run(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process every file landed since the last run, then stop.

        They make one batch unless ``files_per_batch`` is given: a batch has
        fixed costs, and a large delivery comes in many files.
        """
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        query = (
            reader.parquet(landing_dir)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # ---- results -------------------------------------------------------------
    def clean_table(self) -> DataFrame:
        """Every distinct clean trip received so far, in the landing layout."""
        try:
            stored = self.spark.read.parquet(self.clean_path)
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return self.spark.createDataFrame([], self.schema)
            raise
        return stored.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def monthly_totals(self) -> DataFrame:
        """Per pickup month: distinct clean ``trips`` and their ``total_co2_kg``."""
        months = self.spark.read.parquet(self.periods_path).where(F.col("kind") == "month")
        return months.groupBy(F.col("period").alias("month")).agg(
            F.sum("n").cast("long").alias("trips"), F.sum("co2_sum").cast("double").alias("total_co2_kg")
        )

    def period_means(self) -> DataFrame:
        """Per report kind and period: mean CO2 per trip and trip count, from the partials."""
        inc = self.spark.read.parquet(self.periods_path)
        return (
            inc.groupBy("kind", "period")
            .agg(
                F.sum("n").cast("long").alias("n"),
                F.sum("co2_count").alias("co2_count"),
                F.sum("co2_sum").alias("co2_sum"),
            )
            .select(
                F.lit(self.vehicle_type).alias("vehicle_type"),
                "kind",
                "period",
                mean_of(F.col("co2_sum"), F.col("co2_count")).alias("mean_kg"),
                "n",
            )
        )

    def extremes(self) -> DataFrame:
        """Heaviest and lightest hour, weekday, week and month, labelled."""
        return extremes_long(self.period_means()).drop("vehicle_type")
