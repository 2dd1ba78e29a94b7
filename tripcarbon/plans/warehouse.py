"""Stage tables built once per delivery folder and shared by the reports.

Most reports start from the same clean trips. Recomputing the cleaning
(a shuffle on every column of every trip) for each report would dominate
their cost, so the first report that needs a fleet's clean or enriched
trips writes them as stage tables under the shared folder, and every later
report in the same Spark application reads those tables, pruned to the
columns it needs, until a delivered file is added or changed. Writing instead of caching in executor memory means a
lost executor costs nothing: the tables are on shared storage.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from tripcarbon.operators.columns import resolve_columns
from tripcarbon.operators.enrich import enrich_joined, enrich_with_factor, trip_view
from tripcarbon.plans.fleets import FLEETS, Fleet, delivered_files, read_fleet_raw, read_lookup
from tripcarbon.sources.tables import StageTables

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple[str, str], TripWarehouse] = {}


class TripWarehouse:
    """Lazily written stage tables for one delivery folder."""

    def __init__(self, spark: SparkSession, folder: str, stages: StageTables | None = None):
        self.spark = spark
        self.folder = folder
        self.stages = stages or StageTables.fresh(spark, "warehouse")
        self._lock = threading.RLock()
        self._built_from: dict[str, frozenset] = {}

    # ---- inputs --------------------------------------------------------------
    def raw(self, fleet: Fleet, history: bool = False) -> DataFrame | None:
        """The fleet's deliveries stacked (read straight from the delivered files), on request with earlier years."""
        return read_fleet_raw(self.spark, self.folder, fleet, history)

    def lookup(self) -> DataFrame:
        return read_lookup(self.spark, self.folder)

    # ---- stages --------------------------------------------------------------
    def _materialize(self, name: str, build) -> DataFrame | None:
        with self._lock:
            now = delivered_files(self.spark, self.folder)
            if self.stages.exists(name) and self._built_from.get(name) == now:
                return self.stages.read(name)
            df = build()
            if df is None:
                return None
            self._built_from[name] = now
            return self.stages.replace(name, df)

    @staticmethod
    def _suffix(rules: CleaningRules) -> str:
        if rules == DEFAULT_RULES:
            return ""
        return f"_{rules.first_year}_{rules.last_year}"

    def clean(self, fleet: Fleet, rules: CleaningRules = DEFAULT_RULES, history: bool = False) -> DataFrame | None:
        """The fleet's clean trips with the raw columns, names and types, written once; needs no lookup."""

        def build():
            raw = self.raw(fleet, history)
            return None if raw is None else clean_trips(raw, resolve_columns(raw, fleet.name), rules)

        return self._materialize(f"{fleet.name}_clean{self._suffix(rules)}{'_history' if history else ''}", build)

    def enriched(
        self, fleet: Fleet, rules: CleaningRules = DEFAULT_RULES, joined: bool = False, history: bool = False
    ) -> DataFrame | None:
        """The fleet's enriched trips, worked out from the clean ones on read: a projection, no shuffle.

        ``joined=False``: scalar lookup factor, weeks 0-52. ``joined=True``:
        each trip paired with every matching lookup row, ISO weeks 1-53.
        """
        clean = self.clean(fleet, rules, history)
        if clean is None:
            return None
        cols = resolve_columns(clean, fleet.name)
        if joined:
            return enrich_joined(clean, cols, self.lookup(), fleet.vehicle_type, week_base=1)
        return enrich_with_factor(clean, cols, self.lookup(), fleet.vehicle_type, week_base=0)

    def trips(self, rules: CleaningRules = DEFAULT_RULES, joined: bool = False) -> DataFrame:
        """Shared trip columns of every fleet with deliveries, stacked."""
        out = None
        for fleet in FLEETS:
            df = self.enriched(fleet, rules, joined)
            if df is None:
                continue
            view = trip_view(df)
            out = view if out is None else out.unionByName(view)
        if out is None:
            raise FileNotFoundError(f"no trip deliveries under {self.folder}")
        return out


def warehouse_for(spark: SparkSession, folder: str) -> TripWarehouse:
    """The warehouse of ``folder`` in this Spark application, created on first use."""
    key = (spark.sparkContext.applicationId, os.path.abspath(folder) if "://" not in folder else folder)
    with _LOCK:
        wh = _WAREHOUSES.get(key)
        if wh is None or wh.spark is not spark:
            wh = TripWarehouse(spark, folder)
            _WAREHOUSES[key] = wh
        return wh
