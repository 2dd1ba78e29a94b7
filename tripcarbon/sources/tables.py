"""Named stage tables: every pipeline stage is written under a name and read back.

Stage tables live in one catalog database whose files sit under a shared
folder (on a cluster: the folder named by ``spark.checkpoint.dir`` or any
other shared path). Writing a stage cuts the lineage, so a lost executor
only costs the tasks of the stage being written, and later reports read a
compact Parquet table instead of recomputing the shuffle-heavy cleaning.

Replacing a name writes the new table beside the old one, then drops the old
one and gives its name to the new; a partitioned table is overwritten in place. Appending stores new rows in
the table's own types and leaves the stored files untouched.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.sources.deliveries import align_to_schema

_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data, from ``spark.checkpoint.dir``.

    Raises when it is not set: intermediate tables must never go to a
    machine-local folder on a cluster.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stage tables")
    return root.rstrip("/")


def new_stage_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root, unique to this run."""
    return f"{shared_root(spark)}/tripcarbon/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_partitions(spark: SparkSession, files: int = 40) -> Iterator[None]:
    """Within this, a task writes up to ``files`` partitions side by side, and only sorts its rows if there are more."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


_OF_JOBS: dict[tuple[str, str, str], StageTables] = {}


class StageTables:
    """A catalog database of stage tables stored as Parquet under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or f"tripcarbon_{uuid.uuid4().hex[:12]}"
        if not _SAFE_NAME.match(self.database):
            raise ValueError(f"bad database name {self.database!r}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "stages") -> StageTables:
        """Stage tables in a new folder under the shared root."""
        return cls(spark, new_stage_folder(spark, label))

    @classmethod
    def of_job(cls, spark: SparkSession, label: str, source: str) -> StageTables:
        """The tables of one job over one source; a rerun in the same application replaces them."""
        key = (spark.sparkContext.applicationId, label, source.rstrip("/"))
        if key not in _OF_JOBS:
            _OF_JOBS[key] = cls.fresh(spark, label)
        return _OF_JOBS[key]

    def qualified(self, name: str) -> str:
        if not _SAFE_NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, bucket_by: tuple[int, str] | None = None
    ) -> DataFrame:
        """Write ``df`` under ``name``, dropping whatever the name held; returns the stored table.

        ``bucket_by`` names a number of buckets and the column that decides a
        row's bucket: later joins on that column leave the table's rows where they are.
        """
        writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
        if bucket_by:
            writer = writer.bucketBy(*bucket_by)
        if partition_by:
            # A renamed table would lose track of its partitions.
            writer.partitionBy(*partition_by).saveAsTable(self.qualified(name))
            return self.read(name)
        new = f"{name}__new"
        writer.saveAsTable(self.qualified(new))
        self.drop(name)
        self.spark.sql(f"ALTER TABLE {self.qualified(new)} RENAME TO {self.qualified(name)}")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to an existing table, matched by name ignoring case, in its types."""
        target = self.read(name)
        aligned = align_to_schema(df, target.schema)
        # Columns are already in the table's order (partition columns last), so
        # inserting by position keeps the table's format and partitioning.
        aligned.write.insertInto(self.qualified(name), overwrite=False)
        return self.read(name)

    def replace_partition(self, name: str, df: DataFrame, **partition: int) -> DataFrame:
        """Put ``df`` in the place of one partition; the files of all others stay as they are.

        ``df`` may only hold rows of that partition. The new files are complete before the old ones go.
        """
        aligned = align_to_schema(df, self.read(name).schema)
        if aligned.isEmpty():
            values = ", ".join(f"`{column}` = {value:d}" for column, value in partition.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({values})")
            return self.read(name)
        mode = "spark.sql.sources.partitionOverwriteMode"
        old = self.spark.conf.get(mode)
        # Only then are other partitions left alone; inserting takes no such option itself.
        self.spark.conf.set(mode, "dynamic")
        try:
            aligned.write.insertInto(self.qualified(name), overwrite=True)
        finally:
            self.spark.conf.set(mode, old)
        return self.read(name)

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
