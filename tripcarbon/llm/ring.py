"""Spreading rows over shards by a consistent-hash ring with bounded loads.

Every shard has ``points`` virtual nodes on a ring of hashes. A row belongs to
the first node clockwise from its own hash; when that node's shard is full,
it goes on clockwise to the next node whose shard has room. Each shard has
room for its share of the rows, rounded down or up, so shards differ by one
row at most, while a row leaves its own shard only where the loads force it.

The rows before a node form its arc and take the same way, so the overflow is
worked out on counts per arc: ``shards * points`` numbers, however many rows
there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcarbon.llm.hashing import mix
from tripcarbon.llm.scratch import Scratch

POINTS = 512


def ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions of all virtual nodes and their shards; a shard's nodes don't depend on the others."""
    position = mix(np.arange(1, shards * points + 1, dtype=np.uint64)).view(np.int64)
    order = np.argsort(position, kind="stable")
    return position[order], order // points


def hand_out(counts: np.ndarray, owner: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Place each arc's rows, overflow going on clockwise to shards with room.

    Returns pieces (arc, first, end, shard): the arc's rows ranked first to
    end - 1 go to the shard. ``room`` must hold all rows.
    """
    left, given, room = counts.copy(), np.zeros_like(counts), room.copy()
    node, pieces = np.arange(len(owner)), []
    while left.any():
        for arc in np.flatnonzero(left).tolist():
            shard = int(owner[node[arc]])
            if n := int(min(left[arc], room[shard])):
                pieces.append((arc, int(given[arc]), int(given[arc]) + n, shard))
                left[arc] -= n
                given[arc] += n
                room[shard] -= n
        if left.any():
            free = np.flatnonzero(room[owner] > 0)
            node = free[np.searchsorted(free, node) % len(free)]
    return pieces


def shard_rows(df: DataFrame, key: str, shards: int, points: int = POINTS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, gapless from 0.

    ``key`` should tell rows apart; rows without key are placed by a hash of
    the whole row. Equal rows are interchangeable. Columns of ``df`` named
    like the new ones are replaced. An empty table stays empty.
    """
    position, owner = ring(shards, points)
    names = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    arc_of = F.arrow_udf(lambda at: pa.array(np.searchsorted(position, at.to_numpy()) % len(position)), "long")
    whole = F.xxhash64(*names)
    at = F.when(F.col(key).isNull(), whole).otherwise(F.xxhash64(key))
    rows = df.select(F.struct(*names).alias("kept"), at.alias("at"), whole.alias("tie"))
    scratch = Scratch(df.sparkSession, "ring")
    rows = scratch.keep(rows.withColumn("arc", arc_of("at")), "rows")

    counts = np.zeros(len(position), np.int64)
    for arc, n in rows.groupBy("arc").count().collect():
        counts[arc] = n
    total = int(counts.sum())
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    pieces, filled = [], np.zeros(shards, np.int64)
    for arc, first, end, shard in hand_out(counts, owner, room):
        pieces.append((arc, first, end, shard, int(filled[shard]) - first))
        filled[shard] += end - first
    plan = df.sparkSession.createDataFrame(pieces, "arc long, first long, end long, shard int, shift long")
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("at", "tie")) - 1
    placed = rows.withColumn("rank", rank.cast("long")).join(F.broadcast(plan), "arc")
    return placed.where("rank >= first and rank < end").select(
        "kept.*", "shard", (F.col("rank") + F.col("shift")).alias("slot")
    )
