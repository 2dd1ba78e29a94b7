"""Cleaning rules, deduplication and the quarantine of rejected trips.

A raw trip is kept when it has at least one passenger, a positive
distance of at most 100 miles, lasts at most one day (counted in
whole-second boundaries) and was picked up in the chosen calendar years.
A NULL or NaN in any of these fails. Kept rows that are equal in every
column are kept once: there is no trip id, so the whole row is the key.

Plan shape: the predicates are plain comparisons on raw columns, so the
passenger, distance and pickup-range tests reach the Parquet scan as
pushed filters; deduplication is a hash aggregate on all columns with a
map-side partial aggregate, so repeats collapse before the shuffle. It goes
over the rows in slices, as nearly all trips are distinct and a task would
otherwise hold every trip it reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.functions.time import duration_seconds, in_years
from tripcarbon.operators.columns import TripColumns


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning rules; the defaults are the 2024 report's."""

    max_miles: float = 100.0
    max_duration_s: int = 86400
    first_year: int = 2024
    last_year: int = 2024


DEFAULT_RULES = CleaningRules()

# Repeats are removed in so many slices of the rows: a task holds the rows of one slice at a time.
SLICES = 4
SLICE = "slice_of_rows"

# Rule names in the order they are reported.
RULE_NAMES = ("passengers", "min_distance", "max_distance", "duration", "pickup_year")


def passengers_ok(passengers: Column) -> Column:
    """At least one passenger; zero, negative and NULL fail."""
    return passengers > 0


def min_distance_ok(miles: Column) -> Column:
    """A positive distance; zero, negative and NULL fail (NaN passes: it is above every number)."""
    return miles > 0


def max_distance_ok(miles: Column, max_miles: float = 100.0) -> Column:
    """At most ``max_miles``; exactly the limit passes, NULL and NaN fail."""
    return miles <= F.lit(float(max_miles))


def duration_ok(pickup: Column, dropoff: Column, max_duration_s: int = 86400) -> Column:
    """Lasts at most ``max_duration_s`` boundaries; zero and negative pass, NULL fails."""
    return duration_seconds(pickup, dropoff) <= F.lit(int(max_duration_s))


def pickup_year_ok(pickup: Column, first_year: int = 2024, last_year: int = 2024) -> Column:
    """Picked up in calendar years ``first_year``..``last_year`` (wall-clock)."""
    return in_years(pickup, first_year, last_year)


def rule_checks(cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Pass condition of each rule by name (NULL counts as a failure when filtering)."""
    p, d = F.col(cols.passengers), F.col(cols.distance)
    pu, do = F.col(cols.pickup), F.col(cols.dropoff)
    return {
        "passengers": passengers_ok(p),
        "min_distance": min_distance_ok(d),
        "max_distance": max_distance_ok(d, rules.max_miles),
        "duration": duration_ok(pu, do, rules.max_duration_s),
        "pickup_year": pickup_year_ok(pu, rules.first_year, rules.last_year),
    }


def passes_all(cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> Column:
    checks = rule_checks(cols, rules)
    # The pickup range goes first: it is the most selective pushed filter.
    cond = checks["pickup_year"]
    for name in RULE_NAMES:
        if name != "pickup_year":
            cond = cond & checks[name]
    return cond


def apply_rules(raw: DataFrame, cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows passing every rule, repeats kept."""
    return raw.where(passes_all(cols, rules))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column.

    NULL equals NULL, NaN equals NaN and 0.0 equals -0.0 (Spark normalizes
    floating-point grouping keys). Never project or add a column before
    this: that would change which rows count as repeats.

    Equal rows have equal hashes, so they fall into the same slice. Each slice
    reads ``df`` anew, which must give the same rows every time. Only the first
    three columns are hashed: when columns are renamed later, Spark derives the
    slice's condition for every mix of old and new names.

    The number of the slice is one of the columns compared. If slices were
    shuffled by the same columns, Spark would take a part of each into the same
    task, which would then hold the rows of all slices.
    """
    sliced = df.withColumn(SLICE, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns[:3]]), F.lit(SLICES)))
    return reduce(DataFrame.unionAll, [sliced.where(F.col(SLICE) == n).distinct().drop(SLICE) for n in range(SLICES)])


def clean_trips(raw: DataFrame, cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The clean trips: rows passing every rule, each distinct row once, all raw columns."""
    return dedupe_rows(apply_rules(raw, cols, rules))


def failed_rules(cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Array of the names of the rules a row fails, in rule order (empty when it passes)."""
    checks = rule_checks(cols, rules)
    flags = [F.when(~F.coalesce(checks[n], F.lit(False)), F.lit(n)) for n in RULE_NAMES]
    return F.array_compact(F.array(*flags))


def quarantine(raw: DataFrame, cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row failing at least one rule, repeats kept, with ``failed_rules`` added."""
    return raw.withColumn("failed_rules", failed_rules(cols, rules)).where(F.size("failed_rules") > 0)
