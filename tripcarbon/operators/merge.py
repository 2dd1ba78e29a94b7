"""Merging a new delivery into an existing clean table without rebuilding it.

The clean table is the memory of which trips were already seen: a new
delivery's clean rows are added only when no equal row (every column
equal, NULLs equal, NaNs equal) is stored yet. Merging the same delivery
twice adds nothing, so a merge that failed half-way can simply be rerun.

Join shape: the existing table is probed with ``existing LEFT SEMI new``, so
the delivery is the side that is held in memory, and the final anti-join runs
between two delivery-sized inputs. A table that carries a hash of each row
(``with_row_hash``) and is stored in buckets of that hash isn't moved at all:
each bucket meets the delivery's rows of the same bucket where it is read,
however large the delivery. Other tables are streamed past the delivery while
it is small enough to broadcast, and shuffled beyond that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules, apply_rules
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.sources.deliveries import align_to_schema
from tripcarbon.sources.tables import StageTables


def _same_row(left: str, right: str, columns: list[str]) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")) for c in columns],
    )


ROW_HASH = "row_hash"


def with_row_hash(df: DataFrame) -> DataFrame:
    """``df`` with a 64-bit hash of all its columns, which equal rows share."""
    return df.withColumn(ROW_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if c != ROW_HASH]))


def _same_hashed_row(left: str, right: str, columns: list[str]) -> Column:
    """Equal hashes and equal columns. The columns are counted, not joined on, as only the hash decides the bucket."""
    equal = [F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")).cast("int") for c in columns if c != ROW_HASH]
    return (F.col(f"{left}.{ROW_HASH}") == F.col(f"{right}.{ROW_HASH}")) & (reduce(Column.__add__, equal) == len(equal))


def hashed_rows_not_in(existing: DataFrame, incoming: DataFrame, buckets: int) -> DataFrame:
    """As ``rows_not_in``, for tables with a row hash of which ``existing`` is stored in ``buckets``."""
    columns = existing.columns
    new = incoming.select(*[F.col(f"`{c}`") for c in columns]).repartition(buckets, ROW_HASH).distinct()
    seen = existing.alias("e").join(new.alias("n").hint("shuffle_hash"), _same_hashed_row("e", "n", columns), "left_semi")
    return new.alias("n").join(seen.alias("s"), _same_hashed_row("n", "s", columns), "left_anti")


def shared_hashes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each row hash that occurs in both tables once; only hashes are shuffled."""
    return existing.select(ROW_HASH).join(incoming.select(ROW_HASH).hint("shuffle_hash"), ROW_HASH, "left_semi").distinct()


def rows_not_in(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct rows of ``incoming`` that equal no row of ``existing`` (same columns)."""
    columns = existing.columns
    new = incoming.select(*[F.col(f"`{c}`") for c in columns]).distinct()
    seen = existing.alias("e").join(new.alias("n"), _same_row("e", "n", columns), "left_semi")
    return new.alias("n").join(seen.alias("s"), _same_row("n", "s", columns), "left_anti")


# Partition columns of a clean table laid out by pickup month.
MONTH_PARTITIONS = ("pickup_year", "pickup_month")


def with_month_partitions(df: DataFrame, pickup: str) -> DataFrame:
    """``df`` plus ``pickup_year`` and ``pickup_month`` taken from the pickup time."""
    return df.withColumns(
        {
            "pickup_year": F.year(F.col(pickup)).cast("long"),
            "pickup_month": F.month(F.col(pickup)).cast("long"),
        }
    )


def merge_new_rows(
    stages: StageTables, table: str, delivery: DataFrame, rules: CleaningRules = DEFAULT_RULES, buckets: int | None = None
) -> DataFrame:
    """Clean ``delivery`` and append its rows not yet in ``table``; returns the table.

    The delivery's columns are matched to the table's by name ignoring
    case and cast to the table's types before comparing. When the table is
    partitioned by pickup month (``MONTH_PARTITIONS``), only the months the
    delivery touches are read back for the comparison: a delivery of one
    month's trips probes one month of the table, not all of it. The list of
    months is collected to the driver; it is bounded by the calendar.

    ``buckets``: the number of buckets of a table made by ``create_hashed_table``.
    """
    cols = resolve_columns(delivery, "delivery")
    stored = stages.read(table)
    passing = apply_rules(delivery, cols, rules)
    partitioned = all(c in stored.columns for c in MONTH_PARTITIONS)
    if partitioned:
        passing = with_month_partitions(passing, cols.pickup)
    if buckets:
        own = [c for c in stored.columns if c not in (ROW_HASH, *MONTH_PARTITIONS)]
        # The hash is that of the trip in the table's own types and order.
        aligned = align_to_schema(passing.drop(*MONTH_PARTITIONS), stored.select(*own).schema)
        passing = with_month_partitions(with_row_hash(aligned), resolve_columns(aligned, table).pickup)
    passing = align_to_schema(passing, stored.schema)
    if partitioned:
        months = passing.select(*MONTH_PARTITIONS).distinct().collect()
        if not months:
            return stored
        touched = reduce(
            lambda a, b: a | b,
            [(F.col("pickup_year") == r[0]) & (F.col("pickup_month") == r[1]) for r in months],
        )
        stored = stored.where(touched)
    added = hashed_rows_not_in(stored, passing, buckets) if buckets else rows_not_in(stored, passing)
    return stages.append(table, added)


def create_hashed_table(stages: StageTables, table: str, clean: DataFrame, pickup: str, buckets: int) -> DataFrame:
    """Write clean trips by pickup month, and within it in buckets of their row hash, ready for merges."""
    rows = with_month_partitions(with_row_hash(clean), pickup).repartition(buckets, ROW_HASH)
    return stages.replace(table, rows, partition_by=list(MONTH_PARTITIONS), bucket_by=(buckets, ROW_HASH))
