"""Building a Spark session suited to the trip jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces the
# deduplication shuffle to what the data needs, splits skewed partitions
# and turns joins against small measured sides into broadcast joins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tripcarbon",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the jobs' defaults; ``conf`` overrides them.

    ``shuffle_partitions`` should be about two to three times the cluster's
    cores for the deduplication shuffle (adaptive execution then merges
    small partitions); leave it unset to keep the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
