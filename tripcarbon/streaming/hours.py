"""Hourly totals of trips that arrive day by day, final after a limit of delay.

Every trip carries the date on which it arrived. An hour stays open until the
latest pickup of all earlier dates lies ``max_delay`` hours after its end; a
trip that arrives for a closed hour is late. It is written to a table of late
trips and leaves the hour's totals as they are.

What is late depends on the dates alone. So the latest pickup of each date is
kept with the stream's tables, and a trip is judged by the dates before its
own, whether they were read by earlier batches or by the same one. Stops,
restarts and the number of files read at once change nothing. Each batch
replaces its own folders, so a batch that runs again writes the same rows again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcarbon.functions.measures import trip_co2_kgs
from tripcarbon.functions.time import minute_start, whole_minutes
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import lookup_factor
from tripcarbon.operators.reports import EXACT_KG

ARRIVED = "arrived"
HOURS = f"hour_start timestamp_ntz, trips long, late_trips long, kg {EXACT_KG}"
LATEST = f"{ARRIVED} date, latest timestamp_ntz"


class HourlyTotals:
    """Trips and CO2 per pickup hour of one fleet, from clean trips with the date of their arrival.

    ``folder`` (on shared storage) holds ``hours/``, ``late/``, ``latest/`` and
    the stream's checkpoint. Files must land in the order of their dates.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, lookup: DataFrame, vehicle_type: str, max_delay: int = 72):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.lookup, self.vehicle_type, self.max_delay = lookup, vehicle_type, max_delay

    def _stored(self, name: str, schema: str | StructType) -> DataFrame:
        """All batches of a table, empty before the first."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}/*")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise

    def _replace(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        cols = resolve_columns(batch, "landed file")
        self._replace(batch.groupBy(ARRIVED).agg(F.max(cols.pickup).alias("latest")), "latest", batch_id)
        # One row for each date and batch; a date counts once all of its files are read, for later dates only.
        dates = self._stored("latest", LATEST).groupBy(ARRIVED).agg(F.max("latest").alias("latest"))
        before = Window.orderBy(ARRIVED).rowsBetween(Window.unboundedPreceding, -1)
        closed = F.max("latest").over(before) - F.make_dt_interval(hours=F.lit(self.max_delay))
        dates = dates.select(ARRIVED, closed.alias("closed_until"))

        hour = minute_start(F.floor(whole_minutes(cols.pickup) / 60) * 60)
        ended = F.col("hour_start") + F.make_dt_interval(hours=F.lit(1)) <= F.col("closed_until")
        trips = batch.withColumn("hour_start", hour).join(F.broadcast(dates), ARRIVED)
        trips = trips.withColumn("late", F.coalesce(ended, F.lit(False)))
        self._replace(trips.where("late").select(*batch.columns), "late", batch_id)

        kg = trip_co2_kgs(F.col(cols.distance), lookup_factor(self.lookup, self.vehicle_type)).cast(EXACT_KG)
        totals = trips.groupBy("hour_start").agg(
            F.count_if(~F.col("late")).alias("trips"),
            F.count_if("late").alias("late_trips"),
            F.sum(F.when(~F.col("late"), kg)).alias("kg"),
        )
        self._replace(totals, "hours", batch_id)

    def run(self, landing: str, files_per_batch: int = 1) -> None:
        """Read every file landed since the last run, then stop."""
        reader = self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", files_per_batch)
        query = (
            reader.parquet(landing)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def totals(self) -> DataFrame:
        """One row per pickup hour: ``hour_start``, ``trips`` in time, their ``total_co2_kg`` and ``late_trips``."""
        return self._stored("hours", HOURS).groupBy("hour_start").agg(
            F.sum("trips").alias("trips"),
            F.sum("kg").cast("double").alias("total_co2_kg"),
            F.sum("late_trips").alias("late_trips"),
        )

    def late_trips(self) -> DataFrame:
        """The trips set aside."""
        return self._stored("late", self.schema)
