"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the total by its weight. A source whose share is
above ``max_epochs`` times its size is held there, and what it can't take goes
to the others by weight, until every share fits. With the sources sorted by
size over weight this ends at one water level, which two running sums find.

A share of 2.3 times a source's size is taken as two whole repetitions of
every document and a seeded choice of documents for the last 0.3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcarbon.llm.scratch import Scratch

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
SLICES = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def row_hash(id_col: str, text_col: str, source_col: str) -> Column:
    """Tells documents apart, also where ids are missing or repeated."""
    return F.xxhash64(id_col, text_col, source_col)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (source, source_size): their shares of all sizes.

    Sources take the weights in turn, in order of their names by code point,
    the null source last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)) + 1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", cap)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    fits = ranked.withColumn("level", level).withColumn(
        "water", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    )
    target = F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap")))
    return fits.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: rows (doc_id, row, size, source_size, target, repeats).

    Sizes are words. A source's documents are put in an order that only the
    seed, the id and the text decide; those that end nearest to the missing
    fraction or before it are taken once more than the others, so a source
    misses its target by half a document at most. ``row`` is a hash of id,
    text and source: equal rows have the same and are taken equally or in part.
    A null text has size 0; null is a source of its own, the last by name.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    row = row_hash(id_col, text_col, source_col)
    order = F.xxhash64(F.lit(seed), row)
    rows = scratch.keep(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            row.alias("row"),
            order.alias("order"),
            F.pmod(order, F.lit(SLICES)).alias("slice"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "rows",
    )
    slices = scratch.keep(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    sources = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    upto = Window.partitionBy("source").orderBy("slice")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (
        slices.withColumn("slice_end", F.sum("slice_size").over(upto))
        .withColumnRenamed("source", "s")
        .join(sources, F.col("s").eqNullSafe(F.col("source")))
        .withColumn("whole", F.floor(share))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("slice_start", F.col("slice_end") - F.col("slice_size"))
        .select("s", F.col("slice").alias("at"), "slice_start", "slice_end", "source_size", "target", "whole", "part")
    )
    plan = scratch.keep(plan, "plan")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("at")))
    split = (F.col("slice_start") < F.col("part")) & (F.col("part") < F.col("slice_end"))
    columns = ("doc_id", "row", "size", "source_size", "target")
    # Where nothing is left to take in part, empty texts at the start are taken no more often than others.
    once_more = (F.col("part") > 0) & (F.col("slice_end") <= F.col("part"))
    sure = joined.where(~split).select(*columns, (F.col("whole") + once_more.cast("long")).alias("repeats"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("order", "row", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("slice_start") + running - F.col("size") / 2
    edge = joined.where(split).withColumn("extra", (middle <= F.col("part")).cast("long"))
    return sure.unionByName(edge.select(*columns, (F.col("whole") + F.col("extra")).alias("repeats")))


def repeat_documents(
    docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``docs`` with each row as often as ``mixed``, the result of ``mix_sources``, takes it.

    Of rows equal in id, text and source, each is taken as often as they are on average.
    """
    taken = mixed.groupBy("row").agg(F.round(F.avg("repeats")).cast("int").alias("repeats")).where("repeats > 0")
    rows = docs.select(row_hash(id_col, text_col, source_col).alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("kept"))
    return rows.join(taken, "row").select(F.explode(F.array_repeat("kept", F.col("repeats"))).alias("kept")).select("kept.*")
