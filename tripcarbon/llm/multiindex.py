"""Mining hard negatives by an exact search of an inverted multi-index.

Vectors are cut in halves. Each half has a codebook, and a pair of codewords
names a cell, whose vectors form one inverted list. For a query, a codeword
bounds the score of any half that belongs to it: its own score plus the
query's length times the codeword's radius. A heap visits the cells by the sum
of the bounds of their halves, highest first. As soon as the next cell can't
hold a score that is still wanted, no other can, and the search is certified.

A search has two steps. The first visits cells until they hold some thousand
vectors; what is found says how high a score must be to count. The second
visits all cells that reach that. Lists are stored in chunks and queries are
sent in groups, so a task multiplies two small matrices at a time, however
many vectors a cell holds.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcarbon.llm.scratch import Scratch
from tripcarbon.llm.topk import whole_components

SAMPLE = 8192
MOST_CODEWORDS = 64
CELL_ROWS = 1024
FIRST_ROWS = 4096
QUERY_GROUP = 256
FOUND = "anchor long, place int, id long, score long"


def _codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    words = points[:: max(1, len(points) // size)][:size].copy()
    for _ in range(rounds):
        nearest = ((words**2).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
        for word in np.unique(nearest):
            words[word] = points[nearest == word].mean(axis=0)
    return words


class Cells:
    """Two codebooks with their codewords' radii, and how many rows each cell holds."""

    def __init__(self, words: list[np.ndarray], radii: list[np.ndarray], rows_of: dict[int, int]):
        self.words, self.radii, self.rows_of = words, radii, rows_of

    def visited(self, query: np.ndarray, least: float | None) -> list[int]:
        """The cells that may hold a score of ``least`` or more; if it is None, the first cells with ``FIRST_ROWS`` rows."""
        bounds = [
            half @ words.T + np.linalg.norm(half) * radii
            for half, words, radii in zip(np.split(query, [len(query) // 2]), self.words, self.radii, strict=True)
        ]
        # Bounds are rounded; a little more keeps them above all scores.
        slack = 1e-9 * (1 + sum(np.abs(b).max() for b in bounds))
        first, second = (np.argsort(-b) for b in bounds)
        heap, cells, held = [(-bounds[0][first[0]] - bounds[1][second[0]], 0, 0)], [], 0
        while heap:
            bound, i, j = heapq.heappop(heap)
            if held >= FIRST_ROWS if least is None else slack - bound < least:
                break
            cell = int(first[i]) * len(first) + int(second[j])
            if cell in self.rows_of:
                cells.append(cell)
                held += self.rows_of[cell]
            for a, b in [(i, j + 1), (i + 1, 0)] if j == 0 else [(i, j + 1)]:
                if a < len(first) and b < len(second):
                    heapq.heappush(heap, (-bounds[0][first[a]] - bounds[1][second[b]], a, b))
        return cells


class MultiIndex:
    """Inverted lists of ``rows`` (id, label, v: equally long lists of whole numbers) by the cells of two codebooks.

    The codebooks are fitted to about ``SAMPLE`` rows, chosen by a hash of their ids; all rows are indexed.
    """

    def __init__(self, rows: DataFrame, count: int, dims: int, scratch: Scratch):
        self.scratch, self.dims = scratch, dims
        size = min(MOST_CODEWORDS, math.ceil(math.sqrt(count / CELL_ROWS)))
        share = F.pmod(F.xxhash64("id"), F.lit(2**20)) < math.ceil(2**20 * min(1, SAMPLE / count))
        sample = rows.where(share).select("v").limit(2 * SAMPLE).collect() or rows.select("v").limit(1).collect()
        halves = np.split(np.array([r.v for r in sample], float), [dims // 2], axis=1)
        words = [_codebook(half, size) for half in halves]
        size = len(words[0])

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole = batch.column("v").flatten().to_numpy().reshape(-1, dims).astype(float)
                cell, away = np.zeros(len(whole), np.int64), []
                for half, entries in zip(np.split(whole, [dims // 2], axis=1), words, strict=True):
                    nearest = ((entries**2).sum(axis=1) - 2 * half @ entries.T).argmin(axis=1)
                    away.append(np.sqrt(((half - entries[nearest]) ** 2).sum(axis=1)))
                    cell = cell * size + nearest
                columns = {c: batch.column(c) for c in ("id", "label", "v")}
                yield pa.RecordBatch.from_pydict(columns | {"cell": cell, "away0": away[0], "away1": away[1]})

        placed = rows.mapInArrow(place, "id long, label long, v array<long>, cell long, away0 double, away1 double")
        placed = scratch.keep(placed.withColumn("row", F.monotonically_increasing_id()), "placed")
        cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away0").alias("r0"), F.max("away1").alias("r1"))
        cells = cells.collect()
        radii = [np.zeros(size), np.zeros(size)]
        for c in cells:
            for of_half, word, radius in zip(radii, divmod(c.cell, size), (c.r0, c.r1), strict=True):
                of_half[word] = max(of_half[word], radius)
        self.cells = Cells(words, radii, {c.cell: c.n for c in cells})
        chunks = [(c.cell, -(-c.n // CELL_ROWS)) for c in cells]
        self.chunks = scratch.spark.createDataFrame(chunks, "cell long, chunks long")
        chunk = F.pmod(F.xxhash64("row"), F.col("chunks")).alias("chunk")
        lists = placed.join(F.broadcast(self.chunks), "cell").groupBy("cell", chunk)
        self.lists = scratch.keep(lists.agg(F.collect_list(F.struct("id", "label", "v")).alias("list")), "lists")

    def _scored(self, queries: DataFrame, groups: int, k: int, same_label: bool, first: bool) -> DataFrame:
        """The best ``k`` rows of each query's ranges of scores, from the first cells or from all that matter."""
        visited, dims = self.cells.visited, self.dims

        def cells(v: pa.Array, low: pa.Array) -> pa.Array:
            found = [
                visited(np.array(q, float), None if first else min(lows))
                for q, lows in zip(v.to_pylist(), low.to_pylist(), strict=True)
            ]
            return pa.array(found, pa.list_(pa.int64()))

        matrix = lambda rows: rows.field("v").flatten().to_numpy().reshape(-1, dims).astype(float)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for asked, listed in zip(batch.column("asked"), batch.column("list"), strict=True):
                    asked, listed = asked.values, listed.values
                    anchor, of = asked.field("anchor").to_numpy(), asked.field("label").to_numpy()
                    id_, label = listed.field("id").to_numpy(), listed.field("label").to_numpy()
                    scores = matrix(asked) @ matrix(listed).T
                    allowed = ((of[:, None] == label) == same_label) & (anchor[:, None] != id_)
                    lows, highs = asked.field("low").to_pylist(), asked.field("high").to_pylist()
                    for place in range(max(map(len, lows))):
                        low = np.array([x[place] if place < len(x) else np.inf for x in lows])
                        high = np.array([x[place] if place < len(x) else -np.inf for x in highs])
                        q, r = np.nonzero(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
                        order = np.lexsort([id_[r], -scores[q, r], q])
                        q, r = q[order], r[order]
                        best = np.arange(len(q)) - np.searchsorted(q, q) < k
                        q, r = q[best], r[best]
                        columns = {"anchor": anchor[q], "place": np.full(len(q), place, np.int32), "id": id_[r]}
                        yield pa.RecordBatch.from_pydict(columns | {"score": scores[q, r].astype(np.int64)})

        visits = queries.withColumn("cell", F.explode(F.arrow_udf(cells, "array<long>")("v", "low")))
        group = F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group")
        asked = visits.groupBy("cell", group).agg(F.collect_list(F.struct(*queries.columns)).alias("asked"))
        asked = asked.join(F.broadcast(self.chunks), "cell")
        asked = asked.select("cell", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "asked")
        found = asked.join(self.lists, ["cell", "chunk"]).select("asked", "list").mapInArrow(score, FOUND)
        rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def search(self, queries: DataFrame, k: int, same_label: bool, name: str) -> DataFrame:
        """The ``k`` highest scores in each range of each query: (anchor, place, id, score, rank).

        ``queries`` holds (anchor, label, v, low, high), the last two being lists with the ends of its ranges.
        Only rows of the same label count, or only rows of others. Equal scores go to the smaller id.
        """
        groups = -(-queries.count() // QUERY_GROUP) or 1
        first = self._scored(queries, groups, k, same_label, first=True).where(F.col("rank") == k)
        reached = first.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("reached"))
        raised = lambda x, i: F.greatest(x, F.try_element_at("reached", i).cast("double"))
        raised = queries.join(reached, "anchor", "left").withColumn("low", F.transform("low", raised))
        raised = self.scratch.keep(raised.select(queries.columns), f"{name}_raised")
        return self.scratch.keep(self._scored(raised, groups, k, same_label, first=False), name)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives are.

    An anchor's positives are the rows of its label with the highest scores.
    For each, the best rows of other labels are returned whose score is
    between 50 and 95 percent of the positive's: (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score). Scores are inner
    products of components scaled and rounded down to whole numbers; equal ones
    go to the smaller id.

    Rows without id or label, and vectors that are null or hold null or
    non-finite components, take no part. Shorter vectors count as filled up
    with zeros. Rows with an anchor's id are never its positives or negatives;
    an anchor that comes twice is searched once, with its smallest label and vector.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "negatives")
    named = [F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(f"`{label_col}`").alias("label")]
    whole = whole_components(F.col(f"`{vector_col}`"), scale).alias("v")
    usable = f"`{label_col}` is not null"
    rows = scratch.keep(vectors.where(usable).select(*named, whole, is_anchor.alias("asks")).where("id is not null and v is not null"), "rows")
    count, dims = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not count:
        return spark.createDataFrame([], RESULT)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("v"))))
    index = MultiIndex(rows.drop("asks"), count, dims, scratch)

    ends = [F.array(F.lit(x)).alias(name) for name, x in (("low", -math.inf), ("high", math.inf))]
    anchors = rows.where("asks").groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "v")).alias("one"))
    anchors = scratch.keep(anchors.select("anchor", "one.label", "one.v", *ends), "anchors")
    best = index.search(anchors, positives, True, "positives").where("score >= 0")
    best = best.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = scratch.keep(best, "best")

    # Places number the positives from 0 on, without gaps, as they are left out from the lowest score upwards.
    in_order = F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("found")
    low = F.transform("found", lambda f: F.ceil(f.positive_score * percent[0] / 100).cast("double"))
    high = F.transform("found", lambda f: F.floor(f.positive_score * percent[1] / 100).cast("double"))
    ranges = best.groupBy("anchor").agg(in_order).select("anchor", low.alias("low"), high.alias("high"))
    asking = scratch.keep(anchors.drop("low", "high").join(ranges, "anchor"), "asking")
    found = index.search(asking, negatives, False, "found").join(best, ["anchor", "place"])
    return found.select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
