"""Removing long passages that an earlier document already has.

The corpus is read as a de Bruijn graph of words: every run of ``k`` words is
an edge. Of each text's edges only the anchors are stored, the smallest by
hash in each window, which are enough to meet every repeated window:

1. an edge found in two documents or more is repeated;
2. the path around a repeated edge, as far as the windows anchored there
   reach, is compacted to one entry with the coordinates of its first source;
   documents that repeat the whole path lose it at once;
3. where a repeated edge lies on several different paths the graph branches,
   and the windows on each path are compared one by one, wherever the path's
   first document has it.

All steps are groupings and joins on hashes, so the work grows with the
number of words, also for a passage that a third of all documents share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.hashing import word_hashes
from tripcarbon.llm.scratch import Scratch
from tripcarbon.llm.spans import anchored, cut_spans, keyed, rows_with, spans_by_row, windows_of

WINDOW_WORDS = 50
EDGE_WORDS = 20


def _words(text: bytes) -> np.ndarray:
    return word_hashes(text.split())


def _without(text: pa.Array, cut: pa.Array) -> pa.Array:
    rows = []
    for raw, codes in zip(text.to_pylist(), cut.to_pylist(), strict=True):
        words = raw.split()
        kept, at = [], 0
        for start, end in cut_spans(codes):
            kept += words[at:start]
            at = end
        kept += words[at:]
        rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    texts, n_words, n_removed = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
        ["text", "n_words", "n_removed"],
    )


def repeated_word_spans(keys: DataFrame, scratch: Scratch, window: int, k: int) -> DataFrame:
    """Spans (row, start, length) of words whose windows also start in an earlier document."""
    edges = scratch.keep(anchored(keys, _words, window, k), "edges")
    repeated = scratch.keep(
        edges.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("anchor"),
        "repeated",
    )
    on_paths = scratch.keep(edges.join(repeated, "anchor"), "on_paths")
    scratch.drop("edges", "repeated")
    source = F.min(F.struct("doc", "row", "start", "n_windows")).alias("source")
    paths = scratch.keep(on_paths.groupBy("anchor", "span").agg(source), "paths")
    length = F.col("n_windows") + F.lit(window - 1)
    placed = on_paths.join(paths, ["anchor", "span"])
    whole = placed.where("doc > source.doc").select("row", "start", length.alias("length"))
    branching = paths.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    heads = placed.where("doc = source.doc").join(branching, "anchor").select("row", "start", "n_windows")
    windows = scratch.keep(windows_of(keys, heads, _words, window), "windows")
    first = scratch.keep(
        windows.groupBy("window").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b"), "first"
    )
    single = windows.join(first, "window").where("doc > a").select("row", "start", F.lit(window).cast("long").alias("length"))
    return whole.unionByName(single)


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    k: int = EDGE_WORDS,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts in an earlier document.

    Words are runs of anything but ASCII white space. Windows are compared as
    they are in the input, not in what is left of it. Returns all rows with
    the remaining words joined by single spaces, and the columns ``n_words``
    and ``n_removed`` (words before, and removed). With ``keep_layout``, texts
    that lose nothing stay as they are, line ends included.

    A null text counts as empty. Rows without id come last, and rows with one
    id are one document to each other: neither removes words from the other.
    Texts shorter than a window stay whole.
    """
    keys = keyed(docs, id_col, text_col)
    scratch = Scratch(docs.sparkSession, "passages")
    cut = scratch.keep(spans_by_row(repeated_word_spans(keys, scratch, window, k)), "cut")
    scratch.drop("on_paths", "paths", "windows", "first")
    without = F.arrow_udf(_without, "struct<text string, n_words long, n_removed long>")
    left = keys.join(cut, "row", "left").withColumn("left", without(F.col("text").cast("binary"), "cut"))
    text = F.when(F.lit(keep_layout) & F.col("cut").isNull(), F.col("text")).otherwise(F.col("left.text"))
    return rows_with(left, text_col, text, n_words=F.col("left.n_words"), n_removed=F.col("left.n_removed"))
