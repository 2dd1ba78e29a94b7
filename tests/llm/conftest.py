"""Fixtures of the corpus tests: rows made up for each test, and a shared session."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string, shard int"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text, source); some column names are ones that operators use themselves."""

    def build(rows):
        rows = [(i, t, "en", s, None if t is None else len(t), 7, "x", 1) for i, t, s in rows]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: copies, near copies, shared passages, periodic, very long, short, empty and null texts."""
    words = [f"w{i * 7919 % 10007}" for i in range(3000)]
    base = " ".join(words[:300])
    near = " ".join(w if i % 97 else "changed" for i, w in enumerate(words[:300]))
    passage = " ".join(words[1000:1060])
    rows = [
        (1, base, "a"),
        (2, base, "b"),
        (3, near, "a"),
        (4, passage + " " + " ".join(words[400:500]), "c"),
        (5, " ".join(words[600:700]) + "\n" + passage, None),
        (6, "la la la " * 80, "a"),
        (7, "", "a"),
        (8, None, "b"),
        (9, "one two", "b"),
        (10, "One  TWO", "c"),
        (11, " \t\n", "c"),
        (12, " ".join(words) + " " + " ".join(words[::-1]), "a"),
        (13, "été ñandú 你好 \U0001f600 a, b. c!", "d"),
        (None, base, "a"),
        (9, "one two", "b"),
    ]
    return rows
