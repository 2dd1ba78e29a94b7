"""Removing long byte strings that occur more than once anywhere in the corpus.

All suffixes are sorted only through their first ``window`` bytes, most
significant digit first, so that equal groups are exactly the repeated
windows. After each pass, suffixes alone in their group are done:

1. the first digit is the suffix's anchor, a run of ``k`` bytes. Neighbouring
   suffixes share it, so one row stands for all of them;
2. the next digit is the span of bytes that these neighbours cover together.
   Groups still equal now hold repeated windows only;
3. what is left, one copy of each span that shares its anchor with another
   span, is sorted by the windows' remaining bytes, one suffix a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.hashing import BYTE_HASHES
from tripcarbon.llm.scratch import Scratch
from tripcarbon.llm.spans import anchored, cut_spans, keyed, rows_with, spans_by_row, windows_of

WINDOW_BYTES = 200
ANCHOR_BYTES = 40


def _bytes(text: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text, np.uint8)]


def _without(text: pa.Array, cut: pa.Array) -> pa.Array:
    rows = []
    for raw, codes in zip(text.to_pylist(), cut.to_pylist(), strict=True):
        spans, kept, at = cut_spans(codes), [], 0
        for start, end in spans:
            kept.append(raw[at:start])
            at = end
        kept.append(raw[at:])
        rest = b"".join(kept)
        rows.append((rest, len(raw), len(raw) - len(rest), len(spans)))
    columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["rest", "n_bytes", "n_removed", "n_spans"]
    )


def repeated_byte_spans(keys: DataFrame, scratch: Scratch, window: int, k: int) -> DataFrame:
    """Spans (row, start, length) of bytes whose windows occur twice or more."""
    suffixes = scratch.keep(anchored(keys, _bytes, window, k), "suffixes")
    many = lambda df, *digit: df.groupBy(*digit).agg(F.count("*").alias("n")).where("n > 1").select(*digit)
    after_first = scratch.keep(suffixes.join(scratch.keep(many(suffixes, "anchor"), "first"), "anchor"), "after_first")
    scratch.drop("suffixes", "first")
    one = F.min(F.struct("row", "start", "n_windows")).alias("one")
    second = scratch.keep(after_first.groupBy("anchor", "span").agg(F.count("*").alias("n"), one), "second")
    length = F.col("n_windows") + F.lit(window - 1)
    whole = after_first.join(second.where("n > 1").select("anchor", "span"), ["anchor", "span"])
    whole = scratch.keep(whole.select("row", "start", length.alias("length")), "whole")
    scratch.drop("after_first")
    unsettled = second.join(many(second, "anchor"), "anchor").select("one.row", "one.start", "one.n_windows")
    third = scratch.keep(windows_of(keys, unsettled, _bytes, window).drop("doc"), "third")
    scratch.drop("second")
    equal = scratch.keep(many(third, "window"), "equal")
    single = third.join(equal, "window").select("row", "start", F.lit(window).cast("long").alias("length"))
    return whole.unionByName(single)


def drop_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES, k: int = ANCHOR_BYTES
) -> DataFrame:
    """Cut every ``window``-byte string that also starts anywhere else out of the texts.

    Texts are their UTF-8 bytes and matches don't cross them; a string may
    repeat in its own text, also overlapping itself. All copies go. Returns
    all rows with ``text_col`` holding the remaining bytes (binary, as a cut
    may fall within a character), and ``n_bytes``, ``n_removed`` and
    ``n_spans`` (bytes before, bytes removed, runs removed).

    A null text counts as empty; rows repeated as a whole repeat each other.
    """
    keys = keyed(docs, id_col, text_col)
    scratch = Scratch(docs.sparkSession, "bytes")
    cut = scratch.keep(spans_by_row(repeated_byte_spans(keys, scratch, window, k)), "cut")
    scratch.drop("whole", "third", "equal")
    without = F.arrow_udf(_without, "struct<rest binary, n_bytes long, n_removed long, n_spans long>")
    left = keys.join(cut, "row", "left").withColumn("left", without(F.col("text").cast("binary"), "cut"))
    more = {c: F.col(f"left.{c}") for c in ("n_bytes", "n_removed", "n_spans")}
    return rows_with(left, text_col, F.col("left.rest"), **more)
