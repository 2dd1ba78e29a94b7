"""Replacing one month of a fleet's trips by a corrected delivery.

Raw, clean and enriched trips are stored by pickup month. A correction takes
the place of its month in all three tables; other months are neither read nor
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import enrich_with_factor
from tripcarbon.operators.merge import MONTH_PARTITIONS, with_month_partitions
from tripcarbon.operators.reports import exact_sum
from tripcarbon.plans.fleets import Fleet
from tripcarbon.plans.pipeline import EmissionsPipeline
from tripcarbon.sources.tables import StageTables


def _names(fleet: Fleet) -> tuple[str, str, str]:
    return EmissionsPipeline.raw_name(fleet), EmissionsPipeline.clean_name(fleet), EmissionsPipeline.enriched_name(fleet)


def _cleaned(raw: DataFrame, fleet: Fleet) -> DataFrame:
    raw = raw.drop(*MONTH_PARTITIONS)
    cols = resolve_columns(raw, fleet.name)
    return with_month_partitions(clean_trips(raw, cols), cols.pickup)


def _enriched(clean: DataFrame, fleet: Fleet, lookup: DataFrame) -> DataFrame:
    return enrich_with_factor(clean, resolve_columns(clean, fleet.name), lookup, fleet.vehicle_type)


def build_by_month(stages: StageTables, fleet: Fleet, trips: DataFrame, lookup: DataFrame) -> None:
    """Write the fleet's raw, clean and enriched tables, stored by pickup month."""
    raw, clean, enriched = _names(fleet)
    store = lambda name, df: stages.replace(name, df, partition_by=list(MONTH_PARTITIONS))
    by_month = lambda df: df.hint("rebalance", *MONTH_PARTITIONS)
    stored = store(raw, by_month(with_month_partitions(trips, resolve_columns(trips, fleet.name).pickup)))
    stored = store(clean, by_month(_cleaned(stored, fleet)))
    # Clean trips are read month by month, so their enriched ones are in order already.
    store(enriched, _enriched(stored, fleet, lookup))


def replace_month(stages: StageTables, fleet: Fleet, correction: DataFrame, lookup: DataFrame, year: int, month: int) -> None:
    """Put the trips that ``correction`` has of this month in the place of all stored ones, in all three tables.

    Trips of other months in ``correction`` are ignored. Without any of this
    month, the month is empty afterwards. Doing it again changes nothing.
    """
    raw, clean, enriched = _names(fleet)
    place = dict(zip(MONTH_PARTITIONS, (year, month), strict=True))
    of_month = (F.col("pickup_year") == year) & (F.col("pickup_month") == month)
    trips = with_month_partitions(correction, resolve_columns(correction, fleet.name).pickup).where(of_month)
    stored = stages.replace_partition(raw, trips, **place).where(of_month)
    stored = stages.replace_partition(clean, _cleaned(stored, fleet), **place).where(of_month)
    stages.replace_partition(enriched, _enriched(stored, fleet, lookup), **place)


def totals_of_months(stages: StageTables, fleet: Fleet) -> DataFrame:
    """Trips and CO2 total of each stored month of a year (1-12)."""
    trips = stages.read(EmissionsPipeline.enriched_name(fleet))
    return trips.groupBy(F.col("pickup_month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("trip_co2_kgs")).alias("total_co2_kg")
    )
