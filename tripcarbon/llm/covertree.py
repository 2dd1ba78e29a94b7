"""Compressing vectors to a few bytes by product quantisation, with Lloyd's rounds over cover trees.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry of its codebook. The codebooks are fitted to all vectors.
For that, vectors are packed into blocks once, and each block gets a cover
tree for each part: a node covers the points of its subtree within a radius,
and its children cover them within a smaller one. In every round a node whose
nearest entry beats the second by more than twice its radius gives all its
points to that entry at once, with a sum read off the block's cumulative sums;
only other nodes are opened, down to single points. A round sends one sum for
each entry and task, so its traffic doesn't depend on the number of vectors.

All components are whole numbers, so distances and sums are exact and don't
depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tripcarbon.llm.scratch import Scratch
from tripcarbon.llm.topk import whole_components

PARTS, ENTRIES, ROUNDS = 4, 256, 4
BLOCK_ROWS = 1024
LEAF_POINTS = 8
# Children cover their points within this share of their parent's radius.
SHRINK = 0.7
NODE = np.dtype([("start", "<i4"), ("end", "<i4"), ("child", "<i4"), ("children", "<i4"), ("radius", "<f8")])


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and ``b``; exact for whole numbers."""
    return (a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)[None, :]


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points in tree order, and the nodes: each covers a range of that order around its first point."""
    order = np.arange(len(points))
    distances = np.sqrt(np.maximum(_square_distances(points, points), 0))
    nodes = [(0, len(points), 0, 0, distances[0].max(initial=0))]
    at = 0
    while at < len(nodes):
        start, end, _, _, radius = nodes[at]
        if radius > 0 and end - start > LEAF_POINTS:
            members = order[start:end]
            within, owner = radius * SHRINK, np.full(len(members), -1)
            children = []
            while len(open_ := np.flatnonzero(owner < 0)):
                away = distances[members[open_[0]], members[open_]]
                taken = away <= within
                owner[open_[taken]] = len(children)
                children.append((taken.sum(), away[taken].max()))
            order[start:end] = members[np.argsort(owner, kind="stable")]
            nodes[at] = (start, end, len(nodes), len(children), radius)
            for size, reach in children:
                nodes.append((start, start + size, 0, 0, reach))
                start += size
        at += 1
    return order, np.array(nodes, NODE)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def assign(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of ``points``, which are in tree order, and each range's nearest entry: (starts, ends, entry).

    Of equally near entries the first counts.
    """
    found, level = [], nodes[:1]
    while len(level):
        away = _square_distances(points[level["start"]], entries)
        nearest = away.argmin(axis=1)
        each = np.arange(len(level))
        best = np.sqrt(away[each, nearest])
        away[each, nearest] = np.inf
        # A little more than needed, as roots are rounded.
        needed = best + 2 * level["radius"] + 1e-9 * (1 + best + level["radius"])
        sure = (level["radius"] == 0) | (np.sqrt(away.min(axis=1)) > needed)
        found.append((level["start"][sure], level["end"][sure], nearest[sure]))
        leaf = ~sure & (level["children"] == 0)
        single = _ranges(level["start"][leaf], (level["end"] - level["start"])[leaf])
        found.append((single, single + 1, _square_distances(points[single], entries).argmin(axis=1)))
        inner = ~sure & (level["children"] > 0)
        level = nodes[_ranges(level["child"][inner], level["children"][inner])]
    return tuple(np.concatenate(f) for f in zip(*found, strict=True))


def _blocks(width: int):
    """Pack rows (kept, vector) into blocks with a cover tree for each part."""

    def pack(kept: list[pa.Array], vectors: list[np.ndarray]) -> pa.RecordBatch:
        rows, whole = pa.concat_arrays(kept), np.zeros((len(vectors), PARTS * width))
        for row, v in zip(whole, vectors, strict=True):
            row[: len(v)] = v
        trees = [cover_tree(part) for part in np.split(whole, PARTS, axis=1)]
        points = [part[order] for part, (order, _) in zip(np.split(whole, PARTS, axis=1), trees, strict=True)]
        columns = {
            "kept": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            "points": [[p.astype("<i8").tobytes() for p in points]],
            "orders": [[order.astype("<i4").tobytes() for order, _ in trees]],
            "nodes": [[nodes.tobytes() for _, nodes in trees]],
        }
        return pa.RecordBatch.from_pydict(columns)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, vectors = [], []
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, BLOCK_ROWS - len(vectors))
                kept.append(part.column(0))
                vectors += [v.values.to_numpy() for v in part.column(1)]
                at += part.num_rows
                if len(vectors) == BLOCK_ROWS:
                    yield pack(kept, vectors)
                    kept, vectors = [], []
        if vectors:
            yield pack(kept, vectors)

    return blocks


def _trees(row: dict, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for points, order, nodes in zip(row["points"], row["orders"], row["nodes"], strict=True):
        yield np.frombuffer(points, "<i8").reshape(-1, width).astype(float), np.frombuffer(order, "<i4"), np.frombuffer(nodes, NODE)


def _sums(codebooks: list[np.ndarray]):
    """What each codebook entry's points add up to, with their number, as (slot, amount)."""
    width = codebooks[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, len(codebooks[0]), width + 1), np.int64)
        for batch in batches:
            for row in batch.select(["points", "orders", "nodes"]).to_pylist():
                for amounts, entries, (points, _, nodes) in zip(total, codebooks, _trees(row, width), strict=True):
                    start, end, entry = assign(points, nodes, entries)
                    upto = np.zeros((len(points) + 1, width + 1), np.int64)
                    upto[1:, :width] = np.cumsum(points, axis=0)
                    upto[:, width] = np.arange(len(points) + 1)
                    np.add.at(amounts, entry, upto[end] - upto[start])
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": slot, "amount": total.ravel()[slot]})

    return sums


def _codes(codebooks: list[np.ndarray]):
    """Each vector's entries and its squared distance from them."""
    width = codebooks[0].shape[1]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["points", "orders", "nodes"]).to_pylist()):
                kept = batch.column(0)[i].values
                code, error = np.zeros((len(kept), PARTS), np.uint8), np.zeros(len(kept), np.int64)
                for part, (entries, (points, order, nodes)) in enumerate(zip(codebooks, _trees(row, width), strict=True)):
                    start, end, entry = assign(points, nodes, entries)
                    at, entry = _ranges(start, end - start), np.repeat(entry, end - start)
                    code[order[at], part] = entry
                    error[order[at]] += ((points[at] - entries[entry]) ** 2).sum(axis=1).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"kept": kept, "code": [c.tobytes() for c in code], "error": error})

    return codes


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> tuple[DataFrame, list[np.ndarray]]:
    """All columns of ``vectors`` but the vector, with ``code`` and ``error``; and the codebooks, one for each part.

    Components are scaled and rounded down to whole numbers. ``code`` holds one
    byte for each of the four parts, ``error`` the squared distance between the
    whole numbers and what the code stands for. A codebook starts with the
    parts of the 256 vectors with the smallest ids, or of all if there are
    fewer; an entry that no part is nearest to stays as it is.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as filled up with zeros. Ids may be repeated; rows
    without id come last in the order. Columns named code or error are replaced.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "codes")
    names = [c for c in vectors.columns if c != vector_col and c.lower() not in ("code", "error")]
    kept = F.struct(*[F.col(f"`{c}`") for c in names]).alias("kept")
    rows = vectors.select(kept, whole_components(F.col(f"`{vector_col}`"), scale).alias("v")).where("v is not null")
    width = -(-(rows.agg(F.max(F.size("v"))).first()[0] or 1) // PARTS)

    kept_type = rows.schema["kept"].dataType
    packed = [StructField(c, ArrayType(BinaryType())) for c in ("points", "orders", "nodes")]
    blocks = rows.mapInArrow(_blocks(width), StructType([StructField("kept", ArrayType(kept_type)), *packed]))
    blocks = scratch.keep(blocks, "blocks")

    first = rows.orderBy(F.col(f"kept.`{id_col}`").asc_nulls_last(), "v").select("v").limit(ENTRIES).collect()
    start = np.zeros((len(first), PARTS * width))
    for row, (v,) in zip(start, first, strict=True):
        row[: len(v)] = v
    codebooks = np.split(start, PARTS, axis=1)
    for _ in range(ROUNDS if first else 0):
        amounts = blocks.mapInArrow(_sums(codebooks), "slot long, amount long").groupBy("slot").agg(F.sum("amount"))
        total = np.zeros((PARTS, len(first), width + 1), np.int64)
        for slot, amount in amounts.collect():
            total.flat[slot] = amount
        used = total[:, :, width:] > 0
        means = total[:, :, :width] // np.maximum(total[:, :, width:], 1)
        codebooks = list(np.where(used, means, np.stack(codebooks)))

    result = StructType([StructField("kept", kept_type), StructField("code", BinaryType()), StructField("error", LongType())])
    coded = scratch.keep(blocks.mapInArrow(_codes(codebooks), result), "coded")
    return coded.select("kept.*", "code", "error"), [c.astype(np.int64) for c in codebooks]
