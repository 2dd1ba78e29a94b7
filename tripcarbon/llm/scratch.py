"""Intermediate tables of one run, kept as Parquet under the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.sources.tables import new_stage_folder


def few_rows_at_once(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` texts at a time, as some are very long; a smaller setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


@contextmanager
def filters_before_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this, shuffled joins first drop rows by a Bloom filter of the other side's keys, also on small tables.

    Spark adds the filter where the other side is read with a comparison in its
    ``where``. The filter takes 8 MB at most; with far more keys than 10
    million it lets most rows pass, and the join still decides on each.
    """
    bits = 2**26
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {
        "enabled": "true",
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1t",
        "expectedNumItems": "4000000",
        "numBits": str(bits),
        "maxNumBits": str(bits),
    }
    before = {name: spark.conf.get(prefix + name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(prefix + name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(prefix + name, value)


class Scratch:
    """Named tables below a fresh folder under ``spark.checkpoint.dir``.

    Writing a table cuts its lineage: after the loss of an executor only the
    tasks that were writing run again. ``drop`` removes a table written by
    the same object once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        few_rows_at_once(spark)
        self.spark = spark
        self.folder = new_stage_folder(spark, label)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return the stored table."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name not in self._written:
                raise ValueError(f"{name!r} was not written here")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
