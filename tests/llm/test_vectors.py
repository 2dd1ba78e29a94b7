"""Vector compression and hard negatives against brute force, on made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcarbon.llm import covertree, multiindex

SCHEMA = "vec_id long, embedding array<float>, label long, code string, cell int, kept int"


def vectors(n: int, dims: int = 8, seed: int = 1) -> list:
    """Clustered vectors, a third of them equal, and some rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = []
    for i in range(n):
        v = np.ones(dims) * 0.25 if i % 3 == 0 else centres[i % 6] + 0.2 * rng.normal(size=dims)
        rows.append((i * 5, [float(np.float32(x)) for x in v], i % 4 if i % 11 else None))
    odd = [None, [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1)]
    return rows + [(100_000 + i, v, 1) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)


def whole(rows, scale):
    usable = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label in sorted(usable, key=lambda r: r[0])]


def lloyd(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks, all distances compared."""
    x = np.array([v for _, v, _ in whole(rows, 1024)], np.int64)
    codes, errors, books = [], np.zeros(len(x), np.int64), []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            for entry in np.unique(nearest) if turn < rounds else []:
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors += away.min(axis=1)
        books.append(book)
    return np.array(codes).T, errors, books


@pytest.mark.parametrize(("n", "block"), [(700, 128), (700, 4096), (40, 16)])
def test_codes_equal_those_of_plain_lloyd_rounds(table, monkeypatch, n, block):
    monkeypatch.setattr(covertree, "BLOCK_ROWS", block)
    rows = vectors(n)
    coded, books = covertree.compress_vectors(table(rows))
    codes, errors, expected = lloyd(rows)
    found = coded.orderBy("vec_id").collect()
    assert coded.columns == ["vec_id", "label", "cell", "kept", "code", "error"]
    assert [list(r.code) for r in found] == codes.tolist()
    assert [r.error for r in found] == errors.tolist()
    assert all((a == b).all() for a, b in zip(books, expected, strict=True))


def test_a_cover_tree_covers_and_shrinks():
    points = np.random.default_rng(3).normal(size=(300, 4)).round(2)
    order, nodes = covertree.cover_tree(points)
    assert sorted(order) == list(range(300))
    for node in nodes:
        inside = points[order[node["start"] : node["end"]]]
        assert np.sqrt(((inside - inside[0]) ** 2).sum(axis=1)).max() <= node["radius"] + 1e-6
        children = nodes[node["child"] : node["child"] + node["children"]]
        assert (children["radius"] <= covertree.SHRINK * node["radius"] + 1e-9).all()
        assert not len(children) or (children["end"] - children["start"]).sum() == node["end"] - node["start"]


def test_no_vectors_to_compress(table):
    coded, books = covertree.compress_vectors(table([(1, None, 2)]))
    assert coded.count() == 0
    assert all(len(b) == 0 for b in books)


def negatives(rows, every):
    """Hard negatives by comparing all pairs."""
    rows = [r for r in whole(rows, 256) if r[2] is not None]
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.int64)
    labels = np.array([r[2] for r in rows])
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        best = [i for i in np.lexsort([ids, -score]) if ids[i] != ids[a]]
        others = [i for i in best if labels[i] != labels[a]]
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            near = [i for i in others if 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out += [(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(near, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize(("cell", "first", "group"), [(1024, 4096, 256), (16, 20, 7)])
def test_negatives_equal_those_of_all_pairs(table, monkeypatch, cell, first, group):
    monkeypatch.setattr(multiindex, "CELL_ROWS", cell)
    monkeypatch.setattr(multiindex, "FIRST_ROWS", first)
    monkeypatch.setattr(multiindex, "QUERY_GROUP", group)
    rows = vectors(400)
    found = multiindex.mine_negatives(table(rows), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == negatives(rows, 20)


def test_a_heap_visits_cells_by_falling_bounds_and_all_that_matter():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 6))
    words = [x[:9, :3], x[:9, 3:]]
    nearest = [((h[:, None] - w) ** 2).sum(axis=2).argmin(axis=1) for h, w in zip((x[:, :3], x[:, 3:]), words, strict=True)]
    radii = [
        np.array([max([np.linalg.norm(r - w[i]) for r in h[n == i]], default=0.0) for i in range(9)])
        for h, w, n in zip((x[:, :3], x[:, 3:]), words, nearest, strict=True)
    ]
    cell = nearest[0] * 9 + nearest[1]
    cells = multiindex.Cells(words, radii, dict(zip(*np.unique(cell, return_counts=True), strict=True)))
    for query in x[:20]:
        least = np.sort(x @ query)[-10]
        visited = cells.visited(query, least)
        assert set(cell[x @ query >= least]) <= set(visited)
        assert len(visited) == len(set(visited))
    assert set(cells.visited(x[0], -math.inf)) == set(cell)


def test_anchors_that_come_twice_and_empty_tables(table):
    rows = vectors(60)
    expected = negatives(rows, 20)
    anchor = next(r for r in rows if r[0] == expected[0][0])
    twice = multiindex.mine_negatives(table([*rows, anchor]), F.col("vec_id") == anchor[0])
    assert sorted(map(tuple, twice.collect())) == [r for r in expected if r[0] == anchor[0]]
    assert multiindex.mine_negatives(table([]), F.col("vec_id") > 0).count() == 0
    assert multiindex.mine_negatives(table(rows), F.lit(False)).count() == 0
