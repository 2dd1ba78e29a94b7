"""Finding a trip table's role columns and tagging a fleet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate column names per role, in order of preference (yellow cabs use
# the tpep_ prefix, green cabs lpep_).
ROLE_CANDIDATES: dict[str, tuple[str, ...]] = {
    "pickup": ("tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff": ("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    "passengers": ("passenger_count",),
    "distance": ("trip_distance",),
}

# Names the roles get in enriched tables, shared by every fleet.
STANDARD_NAMES = {
    "pickup": "pickup_ts",
    "dropoff": "dropoff_ts",
    "passengers": "passenger_count",
    "distance": "trip_distance",
}


@dataclass(frozen=True)
class TripColumns:
    """The actual spelling of each role column in one trip table."""

    pickup: str
    dropoff: str
    passengers: str
    distance: str

    def as_dict(self) -> dict[str, str]:
        return {
            "pickup": self.pickup,
            "dropoff": self.dropoff,
            "passengers": self.passengers,
            "distance": self.distance,
        }


def find_column(columns: list[str], candidates: tuple[str, ...]) -> str | None:
    """The first candidate present, compared ignoring case, in the column's own spelling."""
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    for cand in candidates:
        if cand.lower() in by_lower:
            return by_lower[cand.lower()]
    return None


def resolve_columns(df: DataFrame, table_name: str = "trips") -> TripColumns:
    """Resolve the four role columns of a trip table; ``ValueError`` if any is missing."""
    found = {role: find_column(df.columns, cands) for role, cands in ROLE_CANDIDATES.items()}
    missing = [role for role, col in found.items() if col is None]
    if missing:
        raise ValueError(f"could not find required columns {missing} in {table_name}: {df.columns}")
    return TripColumns(**found)


def tag_vehicle_type(df: DataFrame, vehicle_type: str) -> DataFrame:
    """All of ``df``'s columns plus a constant ``vehicle_type``."""
    return df.withColumn("vehicle_type", F.lit(vehicle_type))


def standardize(df: DataFrame, cols: TripColumns) -> DataFrame:
    """Rename the role columns to the names shared by all fleets, keeping every other column."""
    mapping = {
        getattr(cols, role): std for role, std in STANDARD_NAMES.items() if getattr(cols, role) != std
    }
    return df.withColumnsRenamed(mapping) if mapping else df
