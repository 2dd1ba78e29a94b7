"""Reference SQL for the jobs of ``tripcarbon.plans.patterns``, in DuckDB's dialect, over the delivered tables."""

from __future__ import annotations

from tripcarbon.plans.reference_sql import _factor, _trips_ctes

_PLACED = f"""
WITH {_trips_ctes()},
placed AS (
    SELECT 'yellow_taxi' AS vehicle_type, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS do_, pu_location_id, do_location_id,
           trip_distance * {_factor('yellow_taxi')} / 1000.0 AS kg FROM yellow_clean
    UNION ALL
    SELECT 'green_taxi', lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id,
           trip_distance * {_factor('green_taxi')} / 1000.0 FROM green_clean
), zoned AS (SELECT p.*, z.borough AS pickup_borough FROM placed p LEFT JOIN taxi_zones z ON z.zone_id = p.pu_location_id)"""

# Every minute of every trip as a row of its own.
TRIPS_UNDER_WAY = f"""{_PLACED},
spans AS (
    SELECT *, date_trunc('minute', pu) AS first, date_trunc('minute', CASE WHEN do_ > pu THEN do_ ELSE pu END) AS last FROM zoned
), minutes AS (
    SELECT vehicle_type, pickup_borough, kg / (date_diff('minute', first, last) + 1) AS share,
           unnest(generate_series(first, last, INTERVAL 1 MINUTE)) AS minute_start
    FROM spans
)
SELECT vehicle_type, pickup_borough, minute_start, COUNT(*) AS trips, SUM(share) AS co2_kg FROM minutes GROUP BY ALL
"""

EMPTY_RETURN_GAPS = f"""{_PLACED},
freed AS (SELECT DISTINCT vehicle_type, do_location_id AS zone_id, do_ FROM placed WHERE do_ > pu)
SELECT p.vehicle_type, p.pu_location_id AS zone_id, p.pu AS pickup_ts, f.do_ AS last_free_ts, date_diff('second', f.do_, p.pu) AS gap_seconds
FROM placed p ASOF LEFT JOIN freed f ON f.vehicle_type = p.vehicle_type AND f.zone_id = p.pu_location_id AND f.do_ <= p.pu
WHERE p.pu_location_id NOT IN (264, 265)
"""

EMISSIONS_CUBE = f"""{_PLACED}
SELECT vehicle_type, pickup_borough, month(pu) AS month, GROUPING(vehicle_type) = 1 AS all_fleets,
       GROUPING(pickup_borough) = 1 AS all_boroughs, GROUPING(month(pu)) = 1 AS all_months, COUNT(*) AS trips, SUM(kg) AS total_co2_kg
FROM zoned GROUP BY CUBE (vehicle_type, pickup_borough, month(pu))
"""

UNUSUAL_DAYS = f"""{_PLACED},
totals AS (SELECT vehicle_type, CAST(pu AS DATE) AS day, SUM(CAST(kg AS DECIMAL(38,10)))::DOUBLE AS kg FROM placed WHERE kg IS NOT NULL GROUP BY ALL),
days AS (
    SELECT v.vehicle_type, d.day, COALESCE(t.kg, 0) AS kg
    FROM (SELECT DISTINCT vehicle_type FROM totals) v
    CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day) d
    LEFT JOIN totals t ON t.vehicle_type = v.vehicle_type AND t.day = d.day
), before AS (
    SELECT a.vehicle_type, a.day, a.kg, b.kg AS earlier, median(b.kg) OVER (PARTITION BY a.vehicle_type, a.day) AS usual
    FROM days a JOIN days b ON b.vehicle_type = a.vehicle_type AND date_diff('day', b.day, a.day) IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE a.day >= DATE '2024-02-26'
), compared AS (
    SELECT vehicle_type, day, kg, usual, median(abs(earlier - usual)) AS spread FROM before GROUP BY ALL
)
SELECT vehicle_type, day AS pickup_date, kg AS total_co2_kg, usual AS usual_kg, spread AS spread_kg,
       abs(kg - usual) > 5 * spread + 0.001 AS unusual
FROM compared
"""

# What flows between known zones, from which the scores follow.
ZONE_FLOWS = f"""{_PLACED}
SELECT vehicle_type, pu_location_id, do_location_id, SUM(kg) AS kg FROM placed
WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265) GROUP BY ALL
"""

BY_JOB = {
    "trips_under_way": TRIPS_UNDER_WAY,
    "empty_return_gaps": EMPTY_RETURN_GAPS,
    "emissions_cube": EMISSIONS_CUBE,
    "unusual_days": UNUSUAL_DAYS,
}
