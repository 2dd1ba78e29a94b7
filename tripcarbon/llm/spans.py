"""Finding the anchored spans of all documents, and cutting spans out of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.hashing import Runs, anchored_spans, merged

SPAN_COLUMNS = "anchor long, span long, doc long, row long, start long, n_windows long"


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document as (doc, row, text, kept_row).

    ``doc`` orders documents, those without id last; ``row`` tells rows apart
    even where ids repeat; ``kept_row`` holds all columns as they came, so
    their names can't clash with those added here.
    """
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    return docs.select(
        doc.alias("doc"),
        F.xxhash64(id_col, text_col).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("kept_row"),
    )


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.astype(np.int64, copy=False)) for k, v in columns.items()})


def anchored(keys: DataFrame, items: Callable[[bytes], np.ndarray], width: int, k: int) -> DataFrame:
    """The anchored spans of every text: all its windows of ``width`` items, grouped by anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[dict[str, np.ndarray]] = []
            for doc, row, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                spans = anchored_spans(items(text), width, k)
                n = len(spans["start"])
                if n:
                    found.append(spans | {"doc": np.full(n, doc), "row": np.full(n, row)})
            if found:
                names = ("anchor", "span", "doc", "row", "start", "n_windows")
                yield _batch({c: np.concatenate([f[c] for f in found]).view(np.int64) for c in names})

    texts = keys.select("doc", "row", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(find, SPAN_COLUMNS)


def windows_of(
    keys: DataFrame, groups: DataFrame, items: Callable[[bytes], np.ndarray], width: int
) -> DataFrame:
    """One row (window, doc, row, start) for each window in ``groups`` (row, start, n_windows)."""
    packed = (F.col("start") * F.lit(2**22) + F.col("n_windows")).alias("group")
    of_row = groups.select("row", packed).groupBy("row").agg(F.collect_set("group").alias("groups"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text, codes in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                codes = np.array(codes, np.int64)
                first, count = codes >> 22, codes & (2**22 - 1)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(first, count) + step
                window = Runs(items(text)).at(start, np.full(len(start), width))
                yield _batch(
                    {
                        "window": window.view(np.int64),
                        "doc": np.full(len(start), doc),
                        "row": np.full(len(start), row),
                        "start": start,
                    }
                )

    texts = keys.select("doc", "row", F.col("text").cast("binary").alias("text")).dropDuplicates(["row"])
    return texts.join(of_row, "row").select("doc", "row", "text", "groups").mapInArrow(
        explode, "window long, doc long, row long, start long"
    )


def spans_by_row(removed: DataFrame) -> DataFrame:
    """Spans (row, start, length) gathered per row, each as start * 2**32 + length."""
    code = F.col("start") * F.lit(2**32) + F.col("length")
    return removed.groupBy("row").agg(F.sort_array(F.collect_set(code)).alias("cut"))


def cut_spans(codes: list[int] | None) -> list[tuple[int, int]]:
    """The merged spans [start, end) behind the codes of ``spans_by_row``."""
    return merged([(c >> 32, (c >> 32) + (c & 0xFFFFFFFF)) for c in codes or []])


def rows_with(kept: DataFrame, text_col: str, text: Column, **more: Column) -> DataFrame:
    """The rows in ``kept_row`` with a new text, and further columns after them."""
    names = kept.schema["kept_row"].dataType.names
    old = [text.alias(c) if c == text_col else F.col(f"kept_row.`{c}`").alias(c) for c in names]
    return kept.select(*old, *[v.alias(k) for k, v in more.items()])
