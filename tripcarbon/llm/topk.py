"""Exact search for each query's highest inner products, by distributed histograms.

Every candidate is scored against every query, in blocks, but scores are never
stored or sorted. A first pass counts each query's scores in wide bins; the
bin that holds the k-th highest score is divided again until it is one score
wide. A last pass returns only what reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcarbon.llm.scratch import Scratch

BINS = 256
QUERIES_AT_ONCE = 4096
CANDIDATES_AT_ONCE = 256


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: list, dims: int) -> np.ndarray:
    """Vectors as rows; missing components count as 0."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidates' ids and their scores (queries x candidates); a query's own row scores minus infinity."""
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
            part = batch.slice(at, CANDIDATES_AT_ONCE)
            own = part.column(0).to_numpy()
            scores = queries @ _matrix([v.values.to_numpy() for v in part.column(1)], queries.shape[1]).T
            scores[ids[:, None] == own[None, :]] = -np.inf
            yield own, scores


def _kth_scores(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, longest: float) -> np.ndarray:
    """Each query's k-th highest score; minus infinity if it has fewer candidates."""
    reach = np.ceil(np.sqrt((queries**2).sum(axis=1)) * longest) + 1
    low, width = -reach, 2 * reach + 1
    missing = np.full(len(ids), k)
    while width.max() > 1:
        step = np.ceil(width / BINS)

        def count(batches: Iterator[pa.RecordBatch], low=low, step=step, width=width) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(ids) * BINS, np.int64)
            base = np.arange(len(ids))[:, None] * BINS
            for _, scores in _scores(batches, ids, queries):
                inside = (scores >= low[:, None]) & (scores < (low + width)[:, None])
                bins = (scores - low[:, None]) / step[:, None]
                total += np.bincount((np.where(inside, bins, 0).astype(np.int64) + base)[inside], minlength=len(total))
            grid = total.reshape(-1, BINS)
            above = np.cumsum(grid[:, ::-1], axis=1)[:, ::-1] - grid
            query, bin_ = np.nonzero((grid > 0) & (above < k))
            yield pa.RecordBatch.from_pydict({"query": query, "bin": bin_, "n": grid[query, bin_]})

        counts = rows.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        needed = rows.sparkSession.createDataFrame(list(enumerate(missing.tolist())), "query long, missing long")
        upto = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        holds = counts.withColumn("upto", upto).join(F.broadcast(needed), "query")
        holds = holds.where("upto >= missing and upto - n < missing").select("query", "bin", "upto", "n").collect()
        found = np.zeros(len(ids), bool)
        next_low = np.full(len(ids), -np.inf)
        for query, bin_, upto_bin, n in holds:
            found[query] = True
            next_low[query] = low[query] + bin_ * step[query]
            missing[query] -= upto_bin - n
        low, width = next_low, np.where(found, step, 1)
    return low


def top_matches(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, scale: int = 64
) -> DataFrame:
    """Each query's ``k`` best other rows: (query_id, rank, vec_id, score).

    Components are scaled and rounded down to whole numbers, so scores are
    exact integers. Equal scores go to the smaller id. Queries with fewer
    candidates get them all. Rows without id, and vectors that are null or
    hold null or non-finite components, take no part; of vectors of different
    length the shorter counts as filled up with zeros.
    """
    scratch = Scratch(vectors.sparkSession, "topk")
    chosen = vectors.select(
        F.col(id_col).cast("long").alias("id"), whole_components(F.col(vector_col), scale).alias("v"), is_query.alias("asks")
    ).where("id is not null and v is not null")
    rows = scratch.keep(chosen, "rows")
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest, dims = rows.agg(F.sqrt(F.max(square)), F.max(F.size("v"))).first()
    candidates = rows.select("id", "v")
    parts = []
    asking = rows.where("asks").select("id", "v").toLocalIterator()
    while block := list(islice(asking, QUERIES_AT_ONCE)):
        ids = np.array([r.id for r in block])
        queries = _matrix([r.v for r in block], dims)
        least = _kth_scores(candidates, ids, queries, k, longest)

        def best(batches: Iterator[pa.RecordBatch], ids=ids, queries=queries, least=least) -> Iterator[pa.RecordBatch]:
            for own, scores in _scores(batches, ids, queries):
                order = np.argsort(own, kind="stable")
                scores = scores[:, order]
                tied = (scores == least[:, None]) & (scores > -np.inf)
                keep = (scores > least[:, None]) | (tied & (np.cumsum(tied, axis=1) <= k))
                query, at = np.nonzero(keep)
                columns = {"query": query, "query_id": ids[query], "vec_id": own[order][at]}
                yield pa.RecordBatch.from_pydict(columns | {"score": scores[query, at].astype(np.int64)})

        found = candidates.mapInArrow(best, "query long, query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        parts.append(scratch.keep(found.withColumn("rank", rank).where(F.col("rank") <= k), f"block{len(parts)}"))
    if not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return vectors.sparkSession.read.parquet(*[scratch.path(f"block{i}") for i in range(len(parts))]).select(
        "query_id", "rank", "vec_id", "score"
    )
