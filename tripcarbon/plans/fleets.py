"""The fleets and how their deliveries are laid out in a delivery folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripcarbon.sources.deliveries import stack_deliveries


@dataclass(frozen=True)
class Fleet:
    """A fleet: its short name, its lookup key and its delivery tables.

    The first delivery fixes the raw table's column names and order; later
    deliveries are stacked onto it by name, ignoring case.
    """

    name: str
    vehicle_type: str
    deliveries: tuple[str, ...]

    @property
    def history(self) -> str:
        """The table of the fleet's trips of earlier years."""
        return f"{self.name}_tripdata_history"


YELLOW = Fleet("yellow", "yellow_taxi", ("yellow_tripdata", "yellow_tripdata_late"))
GREEN = Fleet("green", "green_taxi", ("green_tripdata",))
FLEETS: tuple[Fleet, ...] = (YELLOW, GREEN)
VEHICLE_TYPES = [f.vehicle_type for f in FLEETS]

LOOKUP_TABLE = "vehicle_emissions"


def table_path(folder: str, table: str) -> str:
    """Path of a delivered table: ``{folder}/{table}.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def try_read_table(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """The delivered table, or None when it is not there."""
    try:
        return read_table(spark, folder, table)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_fleet_raw(spark: SparkSession, folder: str, fleet: Fleet, history: bool = False) -> DataFrame | None:
    """Every delivered row of the fleet, stacked; None when none of its files is there.

    With ``history``, the trips of earlier years are stacked as well; their table must be there.

    Fails when a later delivery is there but the main one is missing: its rows
    alone must not pass for the whole year.
    """
    tables = {t: try_read_table(spark, folder, t) for t in fleet.deliveries}
    parts = [df for df in tables.values() if df is not None]
    if not parts:
        return None
    if tables[fleet.deliveries[0]] is None:
        raise FileNotFoundError(f"{table_path(folder, fleet.deliveries[0])} is missing, but later deliveries are there")
    if history:
        parts.append(read_table(spark, folder, fleet.history))
    return stack_deliveries(*parts)


def delivered_files(spark: SparkSession, folder: str) -> frozenset[tuple[str, int, int]]:
    """Path, size and time of change of every trip file delivered to ``folder``."""
    found = set()
    for table in (t for fleet in FLEETS for t in (*fleet.deliveries, fleet.history)):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not store.exists(path):
            continue
        files = store.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return frozenset(found)


def read_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOOKUP_TABLE)
