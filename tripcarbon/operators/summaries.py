"""Small summaries of trips that can be merged: how many distinct ones, and how their CO2 is distributed.

The summary of a month holds a HyperLogLog sketch of its trips and a KLL sketch
of their kilograms. Both stay below some ten thousand bytes however many trips
they cover, and the sketches of several months merge into that of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Estimates of distinct trips are off by 0.8 % on average, ranks of quantiles by a quarter of a percent at most in nearly all cases.
DISTINCT_BITS = 14
RANKS = 1000


def summarise(trips: DataFrame, keys: list[str], row: Column, value: Column) -> DataFrame:
    """One summary for each group of ``keys``; ``row`` tells trips apart."""
    return trips.groupBy(*keys).agg(
        F.hll_sketch_agg(row, DISTINCT_BITS).alias("distinct_trips"),
        F.kll_sketch_agg_double(value, RANKS).alias("kilograms"),
    )


def merged(summaries: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """``trips`` and the named quantiles of each group of ``keys``, from the summaries in it."""
    both = summaries.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("distinct_trips")).cast("double").alias("trips"),
        F.kll_merge_agg_double("kilograms").alias("kilograms"),
    )
    some = F.kll_sketch_get_n_double("kilograms") > 0
    at = lambda q: F.when(some, F.kll_sketch_get_quantile_double("kilograms", F.lit(q)))
    return both.select(*keys, "trips", *[at(q).alias(name) for name, q in quantiles.items()])
