"""Quality rules whose cutoffs are chosen to keep good documents.

A rule rejects documents with more than a cutoff of something bad, such as
symbols in place of letters. Which cutoffs are of use and safe is read off
labelled documents. The bad ones give an order in which cutoffs get stricter,
those first that reject most of them. The good ones say how far to go: before
each step, an exact binomial test must show, at the chosen confidence, that all
rules together reject less than the allowed share of good documents, and the
first failure ends the search. As the order doesn't depend on the good
documents, the confidence need not be divided among cutoffs or rules.

Strata (languages) are tested one by one where they have labels enough, and the
smallest ones together. Without enough labels at all, everything is kept that
the fixed base rules keep.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.hashing import Runs, word_hashes
from tripcarbon.llm.scratch import few_rows_at_once

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rates that rules look at, each in thousandths: (numerator, denominator).
RULES = {
    "symbols per character": ("n_symbols", "word_chars"),
    "repeated lines per word": ("n_dup_lines", "n_words"),
    "words in repeated triples": ("n_repeat_words", "n_words"),
}
CUTOFFS = (0, 5, 10, 20, 30, 50, 75, 100, 150, 200, 300, 400, 500)
FALSE_REJECTIONS = 0.01
ERROR = 0.05

# How many documents have each combination of levels, one level for each rule.
Levels = dict[tuple[int, ...], int]


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The counts of ``COUNTS`` for one text.

    Words are runs of anything but ASCII white space. A repeated line has a
    word and equals an earlier line. Repeated words lie in a run of three that
    the text has twice or more, the first time included.
    """
    words = text.split()
    n = len(words)
    continuation = len(text) - len(text.decode())
    chars = len(text) - continuation - sum(text.count(c) for c in WHITE_SPACE)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if n > 3:
        triples = Runs(word_hashes(words)).all_of(3)
        _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
        hit = times[which] > 1
        if hit.any():
            covered = np.zeros(n, bool)
            for shift in range(3):
                covered[shift : n - 2 + shift] |= hit
            repeated = int(covered.sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def _count(text: pa.Array) -> pa.Array:
    counts = np.array([text_counts(t) for t in text.to_pylist()], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T], list(COUNTS))


def rejects_too_many(rejected: int, good: int, allowed: float) -> float:
    """The exact chance of at most ``rejected`` rejections among ``good`` documents if the rate were ``allowed``.

    Where this is small, the true rate is below ``allowed``.
    """
    if good == 0:
        return 1.0
    if rejected >= good * allowed:
        return 1.0
    log_term = (
        math.lgamma(good + 1)
        - math.lgamma(rejected + 1)
        - math.lgamma(good - rejected + 1)
        + rejected * math.log(allowed)
        + (good - rejected) * math.log1p(-allowed)
    )
    total, ratio = 0.0, 1.0
    for k in range(rejected, -1, -1):
        total += ratio
        ratio *= k / (good - k + 1) * (1 - allowed) / allowed
        if ratio < 1e-17 * total:
            break
    return min(1.0, math.exp(log_term) * total)


def rate(rule: str) -> Column:
    """A rule's rate in thousandths, rounded down; 0 where there is nothing to divide by."""
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.floor(F.col(part) * 1000 / F.col(whole))).otherwise(F.lit(0))


def level(rule: str) -> Column:
    """How many of the cutoffs a rule's rate is above."""
    return sum(((rate(rule) > c).cast("int") for c in CUTOFFS), F.lit(0))


def cutoff_steps(bad: Levels) -> list[tuple[int, int]]:
    """The order in which cutoffs get stricter: steps (rule, level), after which the rule rejects from that level on.

    Next comes the rule that rejects most of the remaining bad documents for
    each cutoff that it gets stricter by. Cutoffs that reject no more of them
    are left out.
    """
    steps, reached = [], [len(CUTOFFS) + 1] * len(RULES)
    while True:
        gains = []
        for i in range(len(RULES)):
            for to in {levels[i] for levels in bad if levels[i]}:
                caught = sum(n for levels, n in bad.items() if levels[i] >= to)
                gains.append((caught / (reached[i] - to), -i, to))
        if not gains:
            return steps
        _, i, to = max(gains)
        steps += [(-i, at) for at in sorted({levels[-i] for levels in bad if levels[-i] >= to}, reverse=True)]
        reached[-i] = to
        bad = {levels: n for levels, n in bad.items() if levels[-i] < to}


def tested_together(good: dict[str | None, int], allowed: float, error: float) -> list[list[str | None]]:
    """Groups of strata that each have good documents enough to pass a test; only the smallest strata share one."""
    by_size = sorted(good, key=lambda s: (good[s], str(s)))
    for shared in range(1, len(by_size) + 1):
        groups = [by_size[:shared], *([s] for s in by_size[shared:])]
        if all(rejects_too_many(0, sum(good[s] for s in g), allowed) <= error / len(groups) for g in groups):
            return groups
    return []


def safe_cutoffs(
    labelled: DataFrame, allowed: float = FALSE_REJECTIONS, error: float = ERROR
) -> Iterator[tuple[str | None, str, int]]:
    """The cutoffs (stratum, rule, cutoff) that reject bad documents and are safe together.

    ``labelled`` holds the counts and the stratum of labelled documents, and whether they are ``good``.
    """
    levels = [level(rule).alias(f"level{i}") for i, rule in enumerate(RULES)]
    bad: Levels = Counter()
    good: dict[str | None, Levels] = defaultdict(Counter)
    for stratum, is_good, *at, n in labelled.groupBy("stratum", "good", *levels).count().collect():
        (good[stratum] if is_good else bad)[tuple(at)] += n
    steps = cutoff_steps(bad)
    groups = tested_together({s: sum(c.values()) for s, c in good.items()}, allowed, error)
    for group in groups:
        left = sum((good[s] for s in group), Counter())
        total, safe = sum(left.values()), {}
        for i, to in steps:
            left = {at: n for at, n in left.items() if at[i] < to}
            if rejects_too_many(total - sum(left.values()), total, allowed) > error / len(groups):
                break
            safe[i] = to
        for i, rule in enumerate(RULES):
            if i in safe:
                yield from ((s, rule, CUTOFFS[safe[i] - 1]) for s in group)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    allowed: float = FALSE_REJECTIONS,
    error: float = ERROR,
) -> DataFrame:
    """All rows of ``docs`` with the counts of ``COUNTS``, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). ``base_failed``: fewer
    than 50 words, or more than half of them in repeated triples. ``kept`` is
    false for these and for documents above a safe cutoff of their stratum.

    A null text counts as empty. Null is a stratum of its own. Strata without
    a good labelled document have no cutoffs. Labels without document, and
    labels of null quality, are ignored. The number of strata must be small;
    their counts go to the driver.
    """
    few_rows_at_once(docs.sparkSession)
    count = F.arrow_udf(_count, "struct<" + ", ".join(f"{c} long" for c in COUNTS) + ">")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    all_columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("kept_row")
    counted = docs.select(all_columns, F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), count(text).alias("c"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))

    quality = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id"))
    quality = quality.agg(F.max(F.col("quality") == 1).alias("good"))
    labelled = counted.select("id", "stratum", "c.*").where(~failed).join(quality, "id")
    too_much = F.lit(False)
    for stratum, rule, cutoff in safe_cutoffs(labelled, allowed, error):
        too_much = too_much | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (rate(rule) > cutoff))
    judged = counted.select("kept_row", "stratum", "c.*").withColumn("base_failed", failed)
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~too_much)
    added = [*COUNTS, "base_failed", "kept"]
    old = [F.col(f"kept_row.`{c}`").alias(c) for c in docs.columns if c.lower() not in added]
    return judged.select(*old, *added)
