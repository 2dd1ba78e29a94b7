"""All stages of the corpus pipeline, one after the other, over small tables made up for the test."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np

import corpus_pipeline


def _decoder():
    lines = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    pieces = {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in lines)}
    return lambda ids: b"".join(pieces[i] for i in np.frombuffer(ids, "<u4").tolist()).decode()


def _run(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(1, 1), (None, 0), (1, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_pipeline_keeps_clean_text_once(spark, documents, odd_rows, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    clean = {100 + i: " ".join(f"d{i}w{j}" for j in range(90)) for i in range(12)}
    rows = odd_rows + list((i, t, "a") for i, t in clean.items())
    rows += [(200, clean[100] + " more", "a"), (300, clean[101].replace("w", "x") + "\n" + passage, "a")]
    rows += [(301, clean[102].replace("w", "y") + "\n" + passage, "a")]
    result = _run(spark, tmp_path, documents([(i, t, "a") for i, t, _ in rows]))
    decode = _decoder()
    texts = {r.doc_id: decode(r.token_ids) for r in result}
    # One source weighs all there is, so each document that is left comes once.
    assert len(texts) == len(result)
    assert {i: texts[i] for i in clean} == clean
    # Copies, near copies, short, empty, null and repetitive texts are gone.
    assert set(texts) == {1, 4, 5, 12, 300, 301} | set(clean)
    assert passage in texts[300] and "shared" not in texts[301]
    # The long text comes after the two whose words it has in the same order.
    assert len(texts[12].split()) < 6000


def test_pipeline_over_an_empty_table(spark, documents, tmp_path):
    assert _run(spark, tmp_path, documents([])) == []
