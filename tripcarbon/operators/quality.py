"""Data-quality counts: leftover checks, rule violations and enriched-table tests.

Checks report counts and never fail by themselves; a caller that wants a
failing run asks ``assert_passed``. Every check that looks at several
conditions does so in one aggregate (one scan of the table), then turns
the counts into rows with ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.functions.time import duration_seconds, in_years
from tripcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripcarbon.operators.columns import TripColumns

# The four leftover-violation checks run after cleaning, in report order.
LEFTOVER_CHECKS = ("Zero passengers", "Zero distance", "Too long distance", "Too long duration")

# Raw-rule violation counts, in report order.
VIOLATION_RULES = (
    "zero_passengers",
    "null_passengers",
    "zero_distance",
    "over_100_miles",
    "over_one_day",
    "outside_2024",
    "extra_copies",
)


def leftover_conditions(cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Conditions of the four leftover checks; NULLs count in none, NaN is over the limit."""
    p, d = F.col(cols.passengers), F.col(cols.distance)
    dur = duration_seconds(F.col(cols.pickup), F.col(cols.dropoff))
    return {
        "Zero passengers": p == 0,
        "Zero distance": d == 0,
        "Too long distance": d > F.lit(float(rules.max_miles)),
        "Too long duration": dur > F.lit(int(rules.max_duration_s)),
    }


def _counts_to_rows(wide: DataFrame, keep: list[str], names: list[str], name_col: str, value_col: str) -> DataFrame:
    aliases = [f"c{i}" for i in range(len(names))]
    renamed = wide.select(*keep, *[F.col(a) for a in aliases])
    long = renamed.unpivot(keep, aliases, name_col, value_col)
    label = F.create_map(*[x for a, n in zip(aliases, names) for x in (F.lit(a), F.lit(n))])
    return long.withColumn(name_col, label[F.col(name_col)])


def leftover_checks(
    df: DataFrame, cols: TripColumns, rules: CleaningRules = DEFAULT_RULES, group_cols: list[str] | None = None
) -> DataFrame:
    """One row per check (and per group): ``check``, ``rows`` matching it. One scan."""
    keep = list(group_cols or [])
    conds = leftover_conditions(cols, rules)
    wide = df.groupBy(*keep).agg(
        *[F.count_if(F.coalesce(conds[n], F.lit(False))).alias(f"c{i}") for i, n in enumerate(LEFTOVER_CHECKS)]
    )
    return _counts_to_rows(wide, keep, list(LEFTOVER_CHECKS), "check", "rows")


def rule_violations(raw: DataFrame, cols: TripColumns, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows breaking each rule, plus the extra copies of repeated rows.

    One shuffle: raw rows are grouped on every column (what deduplication
    does anyway), each distinct row carrying its multiplicity, and the
    rule counts are multiplicity-weighted sums over the groups. A row can
    count under several rules.
    """
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    p, d = F.col(cols.passengers), F.col(cols.distance)
    dur = duration_seconds(F.col(cols.pickup), F.col(cols.dropoff))
    n = F.col("_copies")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), n).otherwise(F.lit(0)))

    conds = [
        p == 0,
        p.isNull(),
        d == 0,
        d > F.lit(float(rules.max_miles)),
        dur > F.lit(int(rules.max_duration_s)),
        ~in_years(F.col(cols.pickup), rules.first_year, rules.last_year),
    ]
    aggs = [F.coalesce(weighted(c), F.lit(0)).cast("long").alias(f"c{i}") for i, c in enumerate(conds)]
    aggs.append(F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias(f"c{len(conds)}"))
    wide = grouped.agg(*aggs)
    return _counts_to_rows(wide, [], list(VIOLATION_RULES), "rule", "rows")


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the table's row count (as a DataFrame, computed by Spark)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def not_null_failures(df: DataFrame, column: str, group_cols: list[str] | None = None) -> DataFrame:
    """``rows`` and ``failures`` (rows where ``column`` is NULL) per group."""
    keep = list(group_cols or [])
    return df.groupBy(*keep).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(column).isNull()).alias("failures")
    )


def accepted_values_failures(
    df: DataFrame, column: str, accepted: list[int], group_cols: list[str] | None = None
) -> DataFrame:
    """One row per group and non-accepted value of ``column``, with ``failures`` = its rows.

    NULL is not a failure (as under SQL ``NOT IN``). No rows means the test passed.
    """
    keep = list(group_cols or [])
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(accepted))
        .groupBy(*keep, column)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


# Accepted week_of_year values of the week test: the integers 0 to 52.
ACCEPTED_WEEKS = list(range(0, 53))


def assert_passed(failures: DataFrame, what: str) -> None:
    """Raise when any row of a test result has failures (collects one row at most)."""
    bad = failures.where(F.col("failures") > 0).limit(1).collect()
    if bad:
        raise AssertionError(f"{what} failed: {bad[0].asDict()}")


def _canonical(df: DataFrame) -> list[Column]:
    """Columns with every NaN and -0.0 made canonical, so equal rows hash alike."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        out.append(c)
    return out


def approx_distinct_rows(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row: ``raw_rows`` (exact) and ``distinct_estimate`` of distinct whole rows.

    HyperLogLog++ over a 64-bit hash of the whole row, in one scan with no
    shuffle of rows: each task keeps a fixed-size sketch, so repeats cannot
    inflate the estimate and memory does not grow with the data. The
    default relative standard deviation of 2% keeps the estimate within 5%
    of the exact count with high probability. NULLs are equal to NULLs,
    NaNs to NaNs and 0.0 to -0.0, as in deduplication.
    """
    row_hash = F.xxhash64(*_canonical(df))
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(row_hash, rsd).cast("double").alias("distinct_estimate"),
    )
