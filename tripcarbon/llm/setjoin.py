"""Joining near copies: documents whose sets of word 5-grams are similar by Jaccard.

Sets are joined by size. A small set enumerates fixed-size subsets: all pairs
from the first shingles in a global order, of which two similar sets share one
by necessity. A large set has too many; it goes on 64 inverted lists, each
under four shingles chosen by min-wise hashing, and the lists are scanned. The
boundary is where enumerating would cost as many entries as the lists. Lists
under single shingles would hold every document with a common passage; those
under four hold similar sets only, and two sets at the threshold miss each
other on all lists with a chance of 3e-11.

Equal sets are one node from the start. Each list is first compared with its
most central set, which settles most of a group of copies in linear time. Two
sets that are still apart then can only be similar if they share something
that this head lacks, or if their sizes allow it; only such pairs are compared
as well. All comparisons count the common shingles exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcarbon.llm.components import connected
from tripcarbon.llm.hashing import Runs, mix, word_hashes
from tripcarbon.llm.scratch import Scratch, filters_before_shuffles
from tripcarbon.llm.spans import keyed

SHINGLE_WORDS = 5
PERCENT = 75
LISTS, CHOSEN = 64, 4
SPARE = 16
_U = np.uint64
_FACTORS = mix(np.arange(1, LISTS * CHOSEN + 1, dtype=_U) * _U(0xA24BAED4963EE407)) | _U(1)


def _first_shingles(n: int) -> int:
    """Two sets with enough in common share two of this many first shingles."""
    return n - -(-PERCENT * n // 100) + 2


# The largest size at which the subsets are no more than the lists.
SMALL = max(n for n in range(1, 1000) if math.comb(_first_shingles(n), 2) <= LISTS)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct 5-word runs, A-Z in lower case; of the whole text if it is shorter."""
    words = text.lower().split()
    runs = Runs(word_hashes(words))
    if len(words) >= SHINGLE_WORDS:
        return np.unique(runs.all_of(SHINGLE_WORDS))
    return runs.at(np.zeros(1, np.int64), np.array([len(words)])) if words else np.zeros(0, _U)


def list_keys(found: np.ndarray) -> np.ndarray:
    """The lists that a set goes on; sets near the boundary go on those of both sizes."""
    n, keys = len(found), []
    if 1 < n <= SMALL:
        first = found[: _first_shingles(n)]
        a, b = np.triu_indices(len(first), 1)
        keys.append(mix(first[a] * _U(3) + first[b]))
    if 100 * n >= PERCENT * SMALL:
        least = np.full(len(_FACTORS), 2**64 - 1, _U)
        for at in range(0, n, 1024):
            np.minimum(least, (found[at : at + 1024, None] * _FACTORS).min(axis=0), out=least)
        place = np.arange(len(least), dtype=_U).reshape(LISTS, CHOSEN)
        keys.append(mix(mix(least.reshape(LISTS, CHOSEN) + place).sum(axis=1, dtype=_U)))
    return np.concatenate(keys) if keys else np.zeros(0, _U)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, keys = [], [], []
        for text in batch.column(2).to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            names.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
            keys.append(list_keys(found).view(np.int64))
        ends = np.cumsum([0, *map(len, keys)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys) if keys else []).cast(pa.int64()))
        columns = {"doc": batch.column(0), "row": batch.column(1), "n": pa.array(sizes, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns | {"set": pa.array(names, pa.int64()), "keys": lists})


def _compare(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two texts share, and those of ``b`` that a text similar to it may share beyond ``a``.

    A set similar to ``b`` has three quarters of it. What it doesn't get from
    ``a`` it must share of the rest; then it shares ``SPARE + 1`` of the first few, or all that it needs.
    ``needs``: how many it must share at least.
    """
    common, extra, needs = [], [], []
    last, x = None, np.zeros(0, _U)
    # One pair at a time, as texts may be very long; pairs with one head often follow each other.
    for head, text in zip(a, b, strict=True):
        if (this := head.as_py()) != last:
            last, x = this, shingles(this)
        y = shingles(text.as_py())
        rest = y[~np.isin(y, x, assume_unique=True)]
        common.append(len(y) - len(rest))
        needed = max(1, -(-PERCENT * len(y) // 100) - common[-1])
        extra.append(rest[: max(0, len(rest) - needed + 1 + SPARE)].view(np.int64))
        needs.append(needed)
    ends = np.cumsum([0, *map(len, extra)])
    rest = pa.array(np.concatenate(extra) if extra else np.zeros(0, np.int64))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)
    return pa.StructArray.from_arrays([pa.array(common, pa.int64()), lists, pa.array(needs, pa.int64())], ["common", "extra", "needs"])


def _similar(common: str, n_a: str, n_b: str) -> Column:
    return (100 + PERCENT) * F.col(common) >= PERCENT * (F.col(n_a) + F.col(n_b))


def _compared(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Pairs (a, b) with their sizes and what ``_compare`` finds.

    Texts travel instead of their shingles, which take more bytes and don't compress.
    """
    side = lambda c: contents.select(F.col("set").alias(c), F.col("n").alias(f"n_{c}"), F.col("text").alias(f"text_{c}"))
    compare = F.arrow_udf(_compare, "struct<common long, extra array<long>, needs long>")("text_a", "text_b")
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("found", compare)
    return both.select("a", "b", "n_a", "n_b", "found.common", "found.extra", "found.needs")


def _rarest(beyond: DataFrame) -> DataFrame:
    """Of what each set has beyond a head, the shingles that the fewest sets have there, as many as are needed.

    Two similar sets share ``needs`` of these shingles, or ``SPARE + 1``. In an
    order that is the same for both, the first one that they share is then
    followed by all others in either set, so it is never among the last ones,
    which are left out. As frequent shingles come last, such as those of a
    second common passage, few sets meet that have only these in common.
    """
    often = beyond.groupBy("head", "shingle").agg(F.count("*").alias("times"))
    of_set = Window.partitionBy("head", "set")
    place = F.row_number().over(of_set.orderBy("times", "shingle"))
    marked = beyond.join(often, ["head", "shingle"]).withColumns({"place": place, "found": F.count("*").over(of_set)})
    return marked.where(F.col("place") <= F.col("found") - F.least("needs", F.lit(SPARE + 1)) + 1).drop("times", "place", "found")


def _still_possible(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of sets that were compared with one head, are apart still, and may be similar.

    Two sets share at most what either shares with the head, plus what both
    have beyond it. So a pair is similar only if the first is enough for their
    sizes, or if they share some of the latter.
    """
    root_of = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    placed = stars.join(root_of("b"), "b", "left").join(root_of("a"), "a", "left")
    own, heads = F.coalesce("root_b", "b"), F.coalesce("root_a", "a")
    placed = placed.select(F.col("a").alias("head"), F.col("b").alias("set"), F.col("n_b").alias("n"), "common", "extra", "needs", own.alias("root"), (own != heads).alias("apart"))
    named = lambda df, c: df.select("head", *[F.col(x).alias(f"{x}_{c}") for x in ("set", "n", "common", "root")], *[x for x in df.columns if x == "shingle"])
    sizes = (100 * F.col("n_x") >= PERCENT * F.col("n_y")) & (100 * F.col("n_y") >= PERCENT * F.col("n_x"))
    differ = (F.col("root_x") != F.col("root_y")) & sizes
    from_head = F.least("common_x", "common_y")
    beyond_head = F.least(F.col("n_x") - F.col("common_x"), F.col("n_y") - F.col("common_y"))
    at_least = PERCENT * (F.col("n_x") + F.col("n_y"))
    enough, possible = (100 + PERCENT) * from_head >= at_least, (100 + PERCENT) * (from_head + beyond_head) >= at_least
    pair = (F.least("set_x", "set_y").alias("a"), F.greatest("set_x", "set_y").alias("b"))
    by_size = named(placed.where("apart"), "x").join(named(placed, "y"), "head").where(differ & enough).select(*pair)
    beyond = _rarest(placed.withColumn("shingle", F.explode("extra")).drop("extra"))
    by_rest = named(beyond.where("apart"), "x").join(named(beyond, "y"), ["head", "shingle"]).where(differ & possible).select(*pair)
    return by_size.unionByName(by_rest).distinct()


def _grouped(keys: DataFrame, scratch: Scratch) -> DataFrame:
    """One row (doc, row, n, root) for each row of ``keys``; near copies have the same root, as have texts without words."""
    texts = keys.select("doc", "row", F.col("text").cast("binary").alias("text"))
    sets = scratch.keep(texts.mapInArrow(_sets, "doc long, row long, n long, set long, keys array<long>"), "sets")

    entries = sets.select(F.explode("keys").alias("key"), "set")
    shared = entries.groupBy("key").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a < b")
    shared = scratch.keep(shared, "shared").where("a < b").select("key")
    # Most keys are on one list only, and most texts are like no other: these needn't be shuffled.
    with filters_before_shuffles(scratch.spark):
        lists = scratch.keep(entries.join(shared, "key").distinct(), "lists")
    # The head of a list is the set that meets most others on its lists: of a group of copies, the original.
    lengths = scratch.keep(lists.groupBy("key").agg(F.count("*").alias("length")), "lengths")
    met = scratch.keep(lists.join(lengths, "key").groupBy("set").agg(F.sum("length").alias("met")), "met")
    head = F.max(F.struct("met", "set")).alias("head")
    heads = scratch.keep(lists.join(met, "set").groupBy("key").agg(head).select("key", F.col("head.set").alias("a")), "heads")

    one = sets.join(met, "set", "left_semi").groupBy("set").agg(F.min(F.struct("row", "n")).alias("one"))
    one = scratch.keep(one.select("set", "one.row", "one.n"), "one")
    # Each set has one row here, but that row may come several times. Texts are dealt out by row for both steps.
    contents = texts.join(one.where("n > 0"), "row").dropDuplicates(["row"]).select("set", "n", "text")
    with filters_before_shuffles(scratch.spark):
        contents = scratch.keep(contents, "contents")

    pairs = lists.join(heads, "key").where("a != set").select("a", F.col("set").alias("b")).distinct()
    stars = scratch.keep(_compared(pairs, contents), "stars")
    links = stars.where(_similar("common", "n_a", "n_b")).select("a", "b")
    near = scratch.keep(connected(links, scratch, "near_roots"), "near")

    # Lists whose sets are apart still are judged by the most central head that any of their sets has met.
    placed = lists.join(near.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    open_lists = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_lists = scratch.keep(lists.join(open_lists.select("key"), "key"), "open_lists")
    known = scratch.keep(heads.join(met.withColumnRenamed("set", "a"), "a").select("key", F.struct("met", "a").alias("best")), "known")
    best = scratch.keep(lists.join(known, "key").groupBy("set").agg(F.max("best").alias("best")), "best")
    widest = scratch.keep(open_lists.join(best, "set").groupBy("key").agg(F.max("best").alias("best")), "widest")
    pairs = open_lists.join(widest.select("key", F.col("best.a").alias("a")), "key").select("a", F.col("set").alias("b"))
    judged = scratch.keep(_compared(pairs.distinct(), contents), "judged")
    rest = scratch.keep(_still_possible(judged, near), "rest")
    more = _compared(rest, contents).where(_similar("common", "n_a", "n_b")).select("a", "b")
    links = links.unionByName(judged.where(_similar("common", "n_a", "n_b")).select("a", "b"))
    roots = connected(links.unionByName(scratch.keep(more, "more")), scratch, "roots")
    scratch.drop("lists", "shared", "lengths", "met", "heads", "one", "contents", "stars")
    scratch.drop("near", "open_lists", "known", "best", "widest", "judged", "rest", "more")

    named = sets.select("doc", "row", "n", "set").join(roots.withColumnRenamed("node", "set"), "set", "left")
    return scratch.keep(named.withColumn("root", F.coalesce("root", "set")).drop("set"), "named")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``n_shingles`` and ``component_id``.

    Documents are linked when their sets' intersection is at least 75 % of
    their union; ``component_id`` is the smallest id reachable by links. Texts
    that are null or without words are linked with nothing. Rows without id
    have none to give: their group is named by its smallest id, or null.
    """
    keys = keyed(docs, id_col, text_col)
    scratch = Scratch(docs.sparkSession, "near-copies")
    named = _grouped(keys, scratch)
    first = scratch.keep(named.where("n > 0").groupBy("root").agg(F.min("doc").alias("first")), "first_docs")
    group = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc"))
    group = F.when(group < 2**63 - 1, group)
    groups = named.join(first, "root", "left").select("row", F.col("n").alias("n_shingles"), group.alias("component_id"))
    groups = scratch.keep(groups.dropDuplicates(["row"]), "groups")
    names = [c for c in docs.columns if c.lower() not in ("n_shingles", "component_id")]
    return keys.select("row", "kept_row").join(groups, "row").select(
        *[F.col(f"kept_row.`{c}`").alias(c) for c in names], "n_shingles", "component_id"
    )


def one_of_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies: one with the smallest id, or without id if none has any.

    Rows may be repeated, and ids too. Texts that are null or without words
    are copies of nothing, and all stay.
    """
    keys = keyed(docs, id_col, text_col)
    scratch = Scratch(docs.sparkSession, "one-of-near-copies")
    named = _grouped(keys, scratch)
    times = named.where("n > 0").groupBy("root", "doc", "row").agg(F.count("*").alias("times"))
    first = times.groupBy("root").agg(F.min(F.struct("doc", "row", "times")).alias("first")).select("first.row", "first.times")
    first = scratch.keep(first, "first_rows")
    wordless = named.where("n = 0").select("row").distinct()
    single = keys.join(first.where("times = 1").select("row").unionByName(wordless), "row", "left_semi")
    # Only rows that came more than once are grouped with their texts; they are few, or few are left of them.
    repeated = scratch.keep(first.where("times > 1").select("row"), "repeated_rows")
    repeated = keys.join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated).select(*[F.col(f"kept_row.`{c}`").alias(c) for c in docs.columns])
