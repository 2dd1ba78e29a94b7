"""Reference SQL for the jobs of ``tripcarbon.plans.studies``, in DuckDB's dialect, over the delivered tables."""

from __future__ import annotations

from tripcarbon.plans.reference_sql import _DUR_G, _DUR_Y, _clean_where, _factor, _trips_ctes

# Clean trips of 2015-2024 of both fleets, the history included, under common names.
_ALL_YEARS = f"""
WITH yellow AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM yellow_tripdata UNION ALL BY NAME SELECT * FROM yellow_tripdata_late
        UNION ALL BY NAME SELECT * FROM yellow_tripdata_history
    ) WHERE {_clean_where('tpep_pickup_datetime', _DUR_Y, 2015, 2024)}
), green AS (
    SELECT DISTINCT * FROM (SELECT * FROM green_tripdata UNION ALL BY NAME SELECT * FROM green_tripdata_history)
    WHERE {_clean_where('lpep_pickup_datetime', _DUR_G, 2015, 2024)}
), trips AS (
    SELECT 'yellow_taxi' AS vehicle_type, vendor_id, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS do_, {_DUR_Y} AS seconds,
           pu_location_id, do_location_id, trip_distance, total_amount, trip_distance * {_factor('yellow_taxi')} / 1000.0 AS kg
    FROM yellow
    UNION ALL
    SELECT 'green_taxi', vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, {_DUR_G},
           pu_location_id, do_location_id, trip_distance, total_amount, trip_distance * {_factor('green_taxi')} / 1000.0
    FROM green
)"""

TOTALS_BY_YEAR = f"""{_ALL_YEARS}
SELECT vehicle_type, year(pu) AS pickup_year, month(pu) AS month, COUNT(*) AS trips, SUM(kg) AS total_co2_kg
FROM trips GROUP BY ALL
"""

FLEET_YEAR_OVER_YEAR = f"""{_ALL_YEARS},
totals AS (SELECT vehicle_type, year(pu) AS pickup_year, month(pu) AS month, SUM(kg) AS total_co2_kg FROM trips GROUP BY ALL)
SELECT t.*, b.total_co2_kg AS previous_year_kg
FROM totals t LEFT JOIN totals b
  ON b.vehicle_type = t.vehicle_type AND b.month = t.month AND b.pickup_year = t.pickup_year - 1
"""

SPEED_OUTLIERS = f"""{_ALL_YEARS}
SELECT vehicle_type, vendor_id, year(pu) AS pickup_year, month(pu) AS month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE seconds > 0 AND trip_distance / (seconds / 3600.0) > 100) AS outliers
FROM trips GROUP BY ALL
"""

REVERSED_TRIPS = f"""{_ALL_YEARS},
marked AS (
    SELECT *, total_amount < 0 AND EXISTS (
        SELECT 1 FROM trips o WHERE o.vehicle_type = t.vehicle_type AND o.vendor_id = t.vendor_id AND o.pu = t.pu AND o.do_ = t.do_
          AND o.pu_location_id = t.pu_location_id AND o.do_location_id = t.do_location_id
          AND o.trip_distance = t.trip_distance AND o.total_amount = -t.total_amount) AS reversal
    FROM trips t
)
SELECT vehicle_type, year(pu) AS pickup_year, COUNT(*) AS trips, COUNT(*) FILTER (WHERE reversal) AS reversals,
       COALESCE(SUM(kg) FILTER (WHERE reversal), 0) AS double_counted_kg
FROM marked GROUP BY ALL
"""

# Trips of 2024 with their zones.
_ZONED = f"""
WITH {_trips_ctes()},
zoned AS (
    SELECT 'yellow_taxi' AS vehicle_type, pu_location_id, do_location_id, trip_distance * {_factor('yellow_taxi')} / 1000.0 AS kg FROM yellow_clean
    UNION ALL
    SELECT 'green_taxi', pu_location_id, do_location_id, trip_distance * {_factor('green_taxi')} / 1000.0 FROM green_clean
)"""

BOROUGH_FLOWS = f"""{_ZONED}
SELECT vehicle_type, p.borough AS pickup_borough, d.borough AS dropoff_borough, COUNT(*) AS trips, SUM(kg) AS total_co2_kg
FROM zoned LEFT JOIN taxi_zones p ON p.zone_id = pu_location_id LEFT JOIN taxi_zones d ON d.zone_id = do_location_id
GROUP BY ALL
"""

TRIP_CO2_PERCENTILES = f"""
WITH {_trips_ctes()},
placed AS (
    SELECT vehicle_type, month_of_year AS month, trip_co2_kgs AS kg,
           COUNT(trip_co2_kgs) OVER (PARTITION BY vehicle_type, month_of_year ORDER BY trip_co2_kgs) AS upto,
           COUNT(trip_co2_kgs) OVER (PARTITION BY vehicle_type, month_of_year) AS n
    FROM trips
)
SELECT vehicle_type, month, MAX(n) AS n, MIN(kg) FILTER (WHERE 100 * upto >= 50 * n) AS p50_kg,
       MIN(kg) FILTER (WHERE 100 * upto >= 90 * n) AS p90_kg, MIN(kg) FILTER (WHERE 100 * upto >= 99 * n) AS p99_kg
FROM placed GROUP BY ALL
"""

VEHICLE_SWITCH_SCENARIOS = f"""
WITH {_trips_ctes()}
SELECT t.vehicle_type, e.vehicle_type AS switched_to, e.co2_grams_per_mile, SUM(trip_co2_kgs) AS actual_kg,
       SUM(trip_distance * e.co2_grams_per_mile / 1000.0) AS switched_kg
FROM trips t, (SELECT DISTINCT vehicle_type, co2_grams_per_mile FROM vehicle_emissions) e
GROUP BY ALL
"""

BY_JOB = {
    "fleet_year_over_year": FLEET_YEAR_OVER_YEAR,
    "speed_outliers": SPEED_OUTLIERS,
    "reversed_trips": REVERSED_TRIPS,
    "borough_flows": BOROUGH_FLOWS,
    "trip_co2_percentiles": TRIP_CO2_PERCENTILES,
    "vehicle_switch_scenarios": VEHICLE_SWITCH_SCENARIOS,
}
