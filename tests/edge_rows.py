"""Hand-made yellow trips at the edges of every rule (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "id BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE"
)


def _t(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


# id, pickup, dropoff, passengers, miles. Row 1 appears twice.
ROWS = [
    (1, "2024-01-01 00:00:00", "2024-01-01 00:30:00", 1, 10.0),
    (1, "2024-01-01 00:00:00", "2024-01-01 00:30:00", 1, 10.0),
    (2, "2024-01-01 00:00:00", "2024-01-01 00:30:00", 1, 10.0),
    (3, "2024-02-05 08:00:00", "2024-02-05 08:10:00", 0, 2.0),
    (4, "2024-02-05 08:00:00", "2024-02-05 08:10:00", None, 2.0),
    (5, "2024-02-05 08:00:00", "2024-02-05 08:10:00", 1, 0.0),
    (6, "2024-02-05 08:00:00", "2024-02-05 08:10:00", 1, -1.0),
    (7, "2024-02-29 23:00:00", "2024-03-01 01:00:00", 2, 100.0),
    (8, "2024-02-29 23:00:00", "2024-03-01 01:00:00", 2, 100.01),
    (9, "2024-06-01 12:00:00", "2024-06-02 12:00:00", 1, 24.0),
    (10, "2024-06-01 12:00:00", "2024-06-02 12:00:01", 1, 24.0),
    (11, "2024-06-01 12:00:00.9", "2024-06-02 12:00:01.1", 1, 24.0),
    (12, "2024-07-07 09:00:00", "2024-07-07 09:00:00", 1, 1.0),
    (13, "2024-11-03 01:50:00", "2024-11-03 01:10:00", 1, 5.0),
    (14, "2023-12-31 23:59:59", "2024-01-01 00:10:00", 1, 3.0),
    (15, "2024-12-31 23:30:00", "2025-01-01 00:30:00", 1, 20.0),
    (16, "2024-03-10 02:30:00", "2024-03-10 03:30:00", 1, 30.0),
    (17, "2024-05-01 10:00:00.9", "2024-05-01 10:00:01.1", 1, 0.5),
    (18, "2024-05-01 10:00:00", None, 1, 2.0),
    (19, "2024-05-01 10:00:00", "2024-05-01 10:10:00", 1, math.nan),
]

KEPT_IDS = {1, 2, 7, 9, 12, 13, 15, 16, 17}

# id -> (seconds, kg at 380 g/mile, mph, hour, weekday, ISO week, month)
EXPECTED = {
    1: (1800, 3.8, 20.0, 0, 1, 1, 1),
    2: (1800, 3.8, 20.0, 0, 1, 1, 1),
    7: (7200, 38.0, 50.0, 23, 4, 9, 2),
    9: (86400, 9.12, 1.0, 12, 6, 22, 6),
    12: (0, 0.38, None, 9, 0, 27, 7),
    13: (-2400, 1.9, None, 1, 0, 44, 11),
    15: (3600, 7.6, 20.0, 23, 2, 1, 12),
    16: (3600, 11.4, 30.0, 2, 0, 10, 3),
    17: (1, 0.19, 1800.0, 10, 3, 18, 5),
}


def edge_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, _t(a), _t(b), p, d) for i, a, b, p, d in ROWS], SCHEMA)


def lookup(spark: SparkSession, rows: list[tuple[str, int]] | None = None) -> DataFrame:
    rows = rows if rows is not None else [("yellow_taxi", 380), ("green_taxi", 350), ("Yellow_Taxi", 999)]
    return spark.createDataFrame(
        [(v, "gasoline", 25, 32, g, 2018) for v, g in rows],
        "vehicle_type STRING, fuel_type STRING, mpg_city BIGINT, mpg_highway BIGINT, "
        "co2_grams_per_mile BIGINT, vehicle_year_avg BIGINT",
    )
