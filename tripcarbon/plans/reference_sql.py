"""Reference SQL for the jobs, in DuckDB's dialect, over the delivered tables.

Each constant states, independently of Spark, what one job returns. The
delivered tables are registered as views under their own names
(``yellow_tripdata``, ``yellow_tripdata_late``, ``green_tripdata``,
``vehicle_emissions``). DuckDB's ``date_diff('second', a, b)`` counts
whole-second boundaries crossed, ``date_part('dow', ts)`` starts Sunday at
0 and ``date_part('week', ts)`` is the ISO week, which are the library's
definitions. Tests run these with DuckDB and compare with the jobs.
"""

from __future__ import annotations

# ---- shared building blocks ------------------------------------------------------

_DUR_Y = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"
_DUR_G = "date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime)"


def _clean_where(pickup: str, dur: str, first: int = 2024, last: int = 2024) -> str:
    return (
        f"passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100 AND {dur} <= 86400 "
        f"AND {pickup} >= TIMESTAMP '{first}-01-01 00:00:00' AND {pickup} < TIMESTAMP '{last + 1}-01-01 00:00:00'"
    )


def _raw_ctes() -> str:
    return """
yellow_raw AS (
    SELECT * FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT * FROM yellow_tripdata_late
),
green_raw AS (SELECT * FROM green_tripdata)"""


def _clean_ctes(first: int = 2024, last: int = 2024) -> str:
    return (
        _raw_ctes()
        + f""",
yellow_clean AS (SELECT DISTINCT * FROM yellow_raw WHERE {_clean_where('tpep_pickup_datetime', _DUR_Y, first, last)}),
green_clean AS (SELECT DISTINCT * FROM green_raw WHERE {_clean_where('lpep_pickup_datetime', _DUR_G, first, last)})"""
    )


def _enriched_select(fleet: str, vehicle_type: str, pu: str, do: str, factor: str, week_shift: int) -> str:
    dur = f"date_diff('second', {pu}, {do})"
    return f"""
    SELECT '{vehicle_type}' AS vehicle_type,
           {pu} AS pickup_ts,
           {do} AS dropoff_ts,
           CAST(passenger_count AS DOUBLE) AS passenger_count,
           trip_distance,
           trip_distance * {factor} / 1000.0 AS trip_co2_kgs,
           CASE WHEN {dur} > 0 THEN trip_distance / ({dur} / 3600.0) END AS avg_mph,
           CAST(date_part('hour', {pu}) AS BIGINT) AS hour_of_day,
           CAST(date_part('dow', {pu}) AS BIGINT) AS day_of_week,
           CAST(date_part('week', {pu}) - {week_shift} AS BIGINT) AS week_of_year,
           CAST(date_part('month', {pu}) AS BIGINT) AS month_of_year"""


def _factor(vehicle_type: str) -> str:
    return f"(SELECT co2_grams_per_mile FROM vehicle_emissions WHERE vehicle_type = '{vehicle_type}')"


def _trips_ctes(first: int = 2024, last: int = 2024, joined: bool = False) -> str:
    """CTE ``trips``: enriched trips of both fleets (scalar factor and weeks 0-52, or joined and ISO weeks)."""
    shift = 0 if joined else 1
    parts = []
    for fleet, vt, pu, do in (
        ("yellow", "yellow_taxi", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        ("green", "green_taxi", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    ):
        if joined:
            sel = _enriched_select(fleet, vt, pu, do, "e.co2_grams_per_mile", shift)
            parts.append(
                f"{sel}\n    FROM {fleet}_clean c JOIN vehicle_emissions e ON e.vehicle_type = '{vt}'"
            )
        else:
            parts.append(f"{_enriched_select(fleet, vt, pu, do, _factor(vt), shift)}\n    FROM {fleet}_clean")
    return _clean_ctes(first, last) + ",\ntrips AS (" + "\n    UNION ALL".join(parts) + "\n)"


_PERIODS_LONG = """
periods AS (
    SELECT vehicle_type, 'hour' AS kind, hour_of_day AS period, trip_co2_kgs FROM trips
    UNION ALL SELECT vehicle_type, 'day', day_of_week, trip_co2_kgs FROM trips
    UNION ALL SELECT vehicle_type, 'week', week_of_year, trip_co2_kgs FROM trips
    UNION ALL SELECT vehicle_type, 'month', month_of_year, trip_co2_kgs FROM trips
),
means AS (
    SELECT vehicle_type, kind, period, AVG(CAST(trip_co2_kgs AS DECIMAL(38,10)))::DOUBLE AS mean_kg, COUNT(*) AS n
    FROM periods GROUP BY vehicle_type, kind, period
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY vehicle_type, kind ORDER BY mean_kg DESC NULLS LAST, period ASC) AS rd,
           ROW_NUMBER() OVER (PARTITION BY vehicle_type, kind ORDER BY mean_kg ASC NULLS FIRST, period ASC) AS ra
    FROM means
)"""

_LABEL = """CASE kind
        WHEN 'hour' THEN CAST((period % 24) + 1 AS VARCHAR)
        WHEN 'day' THEN COALESCE(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][period + 1], CAST(period AS VARCHAR))
        WHEN 'month' THEN COALESCE(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][period], CAST(period AS VARCHAR))
        ELSE CAST(period AS VARCHAR) END"""

_EXTREMES_LONG = f"""
extremes AS (
    SELECT vehicle_type, kind, 'heaviest' AS role, period, mean_kg, n FROM ranked WHERE rd = 1
    UNION ALL
    SELECT vehicle_type, kind, 'lightest' AS role, period, mean_kg, n FROM ranked WHERE ra = 1
),
labelled AS (
    SELECT vehicle_type, kind, role, period, {_LABEL} AS label, mean_kg, n FROM extremes
)"""

_LARGEST = """
largest AS (
    SELECT vehicle_type, trip_co2_kgs, trip_distance FROM (
        SELECT vehicle_type, trip_co2_kgs, trip_distance,
               ROW_NUMBER() OVER (PARTITION BY vehicle_type
                                  ORDER BY trip_co2_kgs DESC NULLS LAST, trip_distance DESC NULLS LAST) AS r
        FROM trips
    ) WHERE r = 1
)"""


def _report(first: int = 2024, last: int = 2024, joined: bool = False) -> str:
    return f"""WITH {_trips_ctes(first, last, joined)},{_PERIODS_LONG},{_EXTREMES_LONG},{_LARGEST}
SELECT vehicle_type, 'largest_trip' AS item, 'largest' AS role, CAST(NULL AS BIGINT) AS period,
       CAST(NULL AS VARCHAR) AS label, trip_co2_kgs AS kg, CAST(NULL AS BIGINT) AS n, trip_distance AS miles
FROM largest
UNION ALL
SELECT vehicle_type, kind, role, period, label, mean_kg, n, CAST(NULL AS DOUBLE) FROM labelled
"""


def _heaviest_lightest(kind: str) -> str:
    return f"""WITH {_trips_ctes()},{_PERIODS_LONG}
SELECT h.vehicle_type, h.period AS heaviest_period, h.mean_kg AS heaviest_kg, h.n AS heaviest_n,
       l.period AS lightest_period, l.mean_kg AS lightest_kg, l.n AS lightest_n
FROM ranked h JOIN ranked l ON h.vehicle_type = l.vehicle_type AND h.kind = l.kind
WHERE h.kind = '{kind}' AND h.rd = 1 AND l.ra = 1
"""


def _yellow_rule(cond: str) -> str:
    return f"SELECT * FROM yellow_tripdata WHERE {cond}\n"


# ---- one constant per job ----------------------------------------------------------

FLEET_MONTHLY_CO2 = f"""WITH {_trips_ctes()}
SELECT vehicle_type, month_of_year AS month, SUM(trip_co2_kgs) AS total_co2_kg
FROM trips GROUP BY vehicle_type, month_of_year
"""

LOAD_TRIPS = f"""WITH {_raw_ctes()}
SELECT 'yellow_taxi' AS vehicle_type, COUNT(*) AS raw_rows FROM yellow_raw
UNION ALL
SELECT 'green_taxi', COUNT(*) FROM green_raw
"""

LOAD_EMISSIONS_LOOKUP = "SELECT * FROM vehicle_emissions\n"

CLEAN_TRIPS = f"""WITH {_clean_ctes()}
SELECT 'yellow_taxi' AS vehicle_type,
       (SELECT COUNT(*) FROM yellow_raw) AS rows_before,
       COUNT(*) AS rows_after,
       COUNT(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE trip_distance > 100) AS over_100_miles,
       COUNT(*) FILTER (WHERE {_DUR_Y} > 86400) AS over_one_day
FROM yellow_clean
UNION ALL
SELECT 'green_taxi', (SELECT COUNT(*) FROM green_raw), COUNT(*),
       COUNT(*) FILTER (WHERE passenger_count = 0),
       COUNT(*) FILTER (WHERE trip_distance = 0),
       COUNT(*) FILTER (WHERE trip_distance > 100),
       COUNT(*) FILTER (WHERE {_DUR_G} > 86400)
FROM green_clean
"""

ENRICH_TRIPS = f"""WITH {_trips_ctes()}
SELECT * FROM trips
"""

ENRICH_TRIPS_JOINED = f"""WITH {_trips_ctes(joined=True)}
SELECT * FROM trips
"""

CHECK_ENRICHED_TRIPS = f"""WITH {_trips_ctes()},
fleets AS (SELECT 'yellow_taxi' AS vehicle_type UNION ALL SELECT 'green_taxi'),
tests AS (
    SELECT f.vehicle_type, 'not_null_trip_co2_kgs' AS test,
           (SELECT COUNT(*) FROM trips t WHERE t.vehicle_type = f.vehicle_type AND t.trip_co2_kgs IS NULL) AS failures
    FROM fleets f
    UNION ALL
    SELECT f.vehicle_type, 'accepted_values_week_of_year',
           (SELECT COUNT(*) FROM trips t WHERE t.vehicle_type = f.vehicle_type
                AND t.week_of_year IS NOT NULL AND t.week_of_year NOT BETWEEN 0 AND 52)
    FROM fleets f
)
SELECT vehicle_type, test, failures, failures = 0 AS passed FROM tests
"""

EMISSIONS_REPORT = _report()

EMISSIONS_END_TO_END = _report()

EMISSIONS_REPORT_ISO_WEEK = _report(joined=True)

INGEST_NEW_TRIP_FILES = """SELECT * FROM yellow_tripdata
UNION ALL
SELECT VENDOR_ID, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, CAST(PASSENGER_COUNT AS BIGINT),
       TRIP_DISTANCE, RATECODE_ID, STORE_AND_FWD_FLAG, PU_LOCATION_ID, DO_LOCATION_ID, PAYMENT_TYPE,
       FARE_AMOUNT, EXTRA, MTA_TAX, TIP_AMOUNT, TOLLS_AMOUNT, IMPROVEMENT_SURCHARGE, TOTAL_AMOUNT,
       CONGESTION_SURCHARGE, AIRPORT_FEE
FROM yellow_tripdata_late
"""

INCREMENTAL_CLEAN_TRIPS = f"""WITH {_clean_ctes()}
SELECT * FROM yellow_clean
"""

APPEND_TRIP_FILE = INGEST_NEW_TRIP_FILES

REPLACE_STAGE_TABLE = f"""WITH {_clean_ctes()}
SELECT COUNT(*) AS rows_read, CAST(20 AS BIGINT) AS columns_read, CAST(0 AS BIGINT) AS old_columns_left
FROM green_clean
"""

CLEAN_TRIPS_MULTI_YEAR = f"""WITH {_clean_ctes(2015, 2024)}
SELECT 'yellow_taxi' AS vehicle_type, CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year, COUNT(*) AS clean_rows
FROM yellow_clean GROUP BY 2
UNION ALL
SELECT 'green_taxi', CAST(year(lpep_pickup_datetime) AS BIGINT), COUNT(*) FROM green_clean GROUP BY 2
"""

CLEAN_TRIPS_PARTITIONED = f"""WITH {_clean_ctes()}
SELECT 'yellow_taxi' AS vehicle_type, CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month, COUNT(*) AS rows
FROM yellow_clean GROUP BY 2, 3
UNION ALL
SELECT 'green_taxi', CAST(year(lpep_pickup_datetime) AS BIGINT), CAST(month(lpep_pickup_datetime) AS BIGINT), COUNT(*)
FROM green_clean GROUP BY 2, 3
"""

SCAN_TRIP_FILE = "SELECT * FROM green_tripdata\n"

SCAN_MONTHLY_FILES = "SELECT * FROM yellow_tripdata\n"

UNION_ALL_FILES = f"""WITH {_raw_ctes()}
SELECT * FROM yellow_raw
"""

TABLE_EXISTS = """SELECT 'yellow_transformed' AS table_name, true AS present
UNION ALL
SELECT 'green_transformed', false
"""

TAG_VEHICLE_TYPE = "SELECT *, 'green_taxi' AS vehicle_type FROM green_tripdata\n"

FILTER_PASSENGERS = _yellow_rule("passenger_count > 0")

FILTER_MIN_DISTANCE = _yellow_rule("trip_distance > 0")

FILTER_MAX_DISTANCE = _yellow_rule("trip_distance <= 100")

FILTER_MAX_DURATION = _yellow_rule(f"{_DUR_Y} <= 86400")

FILTER_PICKUP_YEAR = _yellow_rule(
    "tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'"
)

FILTER_LOOKUP_KEY = "SELECT * FROM vehicle_emissions WHERE vehicle_type = 'yellow_taxi'\n"

LOOKUP_SCALAR = f"""SELECT 'yellow_taxi' AS vehicle_type, {_factor('yellow_taxi')} AS co2_grams_per_mile
UNION ALL
SELECT 'green_taxi', {_factor('green_taxi')}
"""

LOOKUP_JOIN = """SELECT t.lpep_pickup_datetime, t.trip_distance, e.vehicle_type, e.co2_grams_per_mile
FROM green_tripdata t JOIN vehicle_emissions e ON e.vehicle_type = 'green_taxi'
"""

DEDUPE_ROWS = "SELECT DISTINCT * FROM yellow_tripdata\n"

ROW_COUNT = """SELECT 'yellow_tripdata' AS table_name, COUNT(*) AS rows FROM yellow_tripdata
UNION ALL SELECT 'yellow_tripdata_late', COUNT(*) FROM yellow_tripdata_late
UNION ALL SELECT 'green_tripdata', COUNT(*) FROM green_tripdata
UNION ALL SELECT 'vehicle_emissions', COUNT(*) FROM vehicle_emissions
"""


def _violations(fleet: str, vt: str, pu: str, dur: str) -> str:
    return f"""
SELECT '{vt}' AS vehicle_type, rule, rows FROM (
    SELECT
        COUNT(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
        COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
        COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
        COUNT(*) FILTER (WHERE trip_distance > 100) AS over_100_miles,
        COUNT(*) FILTER (WHERE {dur} > 86400) AS over_one_day,
        COUNT(*) FILTER (WHERE NOT ({pu} >= TIMESTAMP '2024-01-01 00:00:00' AND {pu} < TIMESTAMP '2025-01-01 00:00:00')) AS outside_2024,
        COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {fleet}_raw)) AS extra_copies
    FROM {fleet}_raw
) UNPIVOT (rows FOR rule IN (zero_passengers, null_passengers, zero_distance, over_100_miles,
                             over_one_day, outside_2024, extra_copies))"""


RAW_RULE_VIOLATIONS = (
    f"WITH {_raw_ctes()}"
    + _violations("yellow", "yellow_taxi", "tpep_pickup_datetime", _DUR_Y)
    + "\nUNION ALL"
    + _violations("green", "green_taxi", "lpep_pickup_datetime", _DUR_G)
    + "\n"
)

CLEAN_COUNTS = f"""WITH {_clean_ctes()}
SELECT 'yellow_taxi' AS vehicle_type, (SELECT COUNT(*) FROM yellow_raw) AS rows_before,
       (SELECT COUNT(*) FROM yellow_clean) AS rows_after,
       (SELECT COUNT(*) FROM yellow_raw) - (SELECT COUNT(*) FROM yellow_clean) AS removed
UNION ALL
SELECT 'green_taxi', (SELECT COUNT(*) FROM green_raw), (SELECT COUNT(*) FROM green_clean),
       (SELECT COUNT(*) FROM green_raw) - (SELECT COUNT(*) FROM green_clean)
"""


def _checks(table: str, vt: str, stage: str, dur: str) -> str:
    return f"""
SELECT '{vt}' AS vehicle_type, '{stage}' AS stage, "check", rows FROM (
    SELECT COUNT(*) FILTER (WHERE passenger_count = 0) AS "Zero passengers",
           COUNT(*) FILTER (WHERE trip_distance = 0) AS "Zero distance",
           COUNT(*) FILTER (WHERE trip_distance > 100) AS "Too long distance",
           COUNT(*) FILTER (WHERE {dur} > 86400) AS "Too long duration"
    FROM {table}
) UNPIVOT (rows FOR "check" IN ("Zero passengers", "Zero distance", "Too long distance", "Too long duration"))"""


CLEAN_CHECKS = (
    f"WITH {_clean_ctes()}"
    + "\nUNION ALL".join(
        [
            _checks("yellow_raw", "yellow_taxi", "raw", _DUR_Y),
            _checks("yellow_clean", "yellow_taxi", "clean", _DUR_Y),
            _checks("green_raw", "green_taxi", "raw", _DUR_G),
            _checks("green_clean", "green_taxi", "clean", _DUR_G),
        ]
    )
    + "\n"
)

CHECK_NOT_NULL = (
    f"WITH {_clean_ctes()},"
    + """
lookup AS (SELECT * FROM vehicle_emissions WHERE vehicle_type <> 'green_taxi'),
trips AS (
    SELECT 'yellow_taxi' AS vehicle_type,
           trip_distance * (SELECT co2_grams_per_mile FROM lookup WHERE vehicle_type = 'yellow_taxi') / 1000.0 AS trip_co2_kgs
    FROM yellow_clean
    UNION ALL
    SELECT 'green_taxi',
           trip_distance * (SELECT co2_grams_per_mile FROM lookup WHERE vehicle_type = 'green_taxi') / 1000.0
    FROM green_clean
)
SELECT vehicle_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE trip_co2_kgs IS NULL) AS failures,
       COUNT(*) FILTER (WHERE trip_co2_kgs IS NULL) = 0 AS passed
FROM trips GROUP BY vehicle_type
"""
)

CHECK_ACCEPTED_VALUES = f"""WITH {_trips_ctes(joined=True)}
SELECT vehicle_type, week_of_year, COUNT(*) AS failures
FROM trips WHERE week_of_year IS NOT NULL AND week_of_year NOT BETWEEN 0 AND 52
GROUP BY vehicle_type, week_of_year
"""

CHECK_WEEK_RANGE_MULTI_YEAR = f"""WITH {_trips_ctes(2015, 2024, joined=True)}
SELECT vehicle_type, week_of_year, COUNT(*) AS failures
FROM trips WHERE week_of_year IS NOT NULL AND week_of_year NOT BETWEEN 0 AND 52
GROUP BY vehicle_type, week_of_year
"""

DURATION_SECONDS = f"""SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {_DUR_Y} AS duration_s
FROM yellow_tripdata
"""

TRIP_CO2_KGS = f"""SELECT trip_distance, trip_distance * {_factor('green_taxi')} / 1000.0 AS trip_co2_kgs
FROM green_tripdata
"""

AVG_MPH = f"""SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       CASE WHEN {_DUR_Y} > 0 THEN trip_distance / ({_DUR_Y} / 3600.0) END AS avg_mph
FROM yellow_tripdata
"""

TRIP_CALENDAR_PARTS = """SELECT tpep_pickup_datetime,
       CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS month_of_year,
       CAST(date_part('week', tpep_pickup_datetime) AS BIGINT) AS week_iso,
       CAST(date_part('week', tpep_pickup_datetime) - 1 AS BIGINT) AS week_zero_based,
       CAST(date_part('dow', tpep_pickup_datetime) AS BIGINT) AS day_of_week,
       CAST(date_part('hour', tpep_pickup_datetime) AS BIGINT) AS hour_of_day
FROM yellow_tripdata
"""

PERIOD_LABELS = f"""WITH {_trips_ctes()},
kinds AS (
    SELECT DISTINCT 'hour' AS kind, hour_of_day AS period FROM trips
    UNION SELECT DISTINCT 'day', day_of_week FROM trips
    UNION SELECT DISTINCT 'month', month_of_year FROM trips
)
SELECT kind, period, {_LABEL} AS label FROM kinds
"""

FORMAT_MEASURES = f"""WITH report AS ({_report()})
SELECT vehicle_type, item, role, printf('%.4f', kg) AS kg_text,
       CASE WHEN miles IS NOT NULL THEN printf('%.2f', miles) END AS miles_text
FROM report
"""

AVG_CO2_BY_PERIOD = f"""WITH {_trips_ctes()},{_PERIODS_LONG}
SELECT vehicle_type, kind, period, mean_kg, n FROM means
"""

LARGEST_TRIP = f"""WITH {_trips_ctes()},{_LARGEST}
SELECT * FROM largest
"""

RANK_PERIODS = f"""WITH {_trips_ctes()},{_PERIODS_LONG}
SELECT vehicle_type, kind, period, mean_kg, n, rd AS rank_desc FROM ranked
"""

HEAVIEST_LIGHTEST_HOUR = _heaviest_lightest("hour")

HEAVIEST_LIGHTEST_DAY = _heaviest_lightest("day")

HEAVIEST_LIGHTEST_WEEK = _heaviest_lightest("week")

HEAVIEST_LIGHTEST_MONTH = _heaviest_lightest("month")

EMISSIONS_EXTREMES = f"""WITH {_trips_ctes()},{_PERIODS_LONG},{_EXTREMES_LONG}
SELECT vehicle_type, kind, role, period, label, mean_kg, n FROM labelled
"""

EMISSIONS_EXTREMES_MULTI_YEAR = f"""WITH {_trips_ctes(2015, 2024)},{_PERIODS_LONG},{_EXTREMES_LONG}
SELECT vehicle_type, kind, role, period, label, mean_kg, n FROM labelled
"""

_MONTH_LABEL = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month_of_year]"

MONTHLY_SERIES = f"""WITH {_trips_ctes()}
SELECT vehicle_type, month_of_year AS month, {_MONTH_LABEL} AS month_label, SUM(trip_co2_kgs) AS total_co2_kg
FROM trips GROUP BY vehicle_type, month_of_year
"""

MONTHLY_SERIES_WIDE = f"""WITH {_trips_ctes()}
SELECT month_of_year AS month, {_MONTH_LABEL} AS month_label,
       SUM(trip_co2_kgs) FILTER (WHERE vehicle_type = 'yellow_taxi') AS yellow_taxi_kg,
       SUM(trip_co2_kgs) FILTER (WHERE vehicle_type = 'green_taxi') AS green_taxi_kg
FROM trips GROUP BY month_of_year
"""

MONTHLY_SERIES_MULTI_YEAR = f"""WITH {_trips_ctes(2015, 2024)}
SELECT vehicle_type, CAST(year(pickup_ts) AS BIGINT) AS pickup_year, month_of_year AS month,
       SUM(trip_co2_kgs) AS total_co2_kg, COUNT(*) AS trips
FROM trips GROUP BY 1, 2, 3
"""


def _quarantine(fleet: str, vt: str, pu: str, do: str) -> str:
    dur = f"date_diff('second', {pu}, {do})"
    return f"""
SELECT * FROM (
    SELECT '{vt}' AS vehicle_type, {pu} AS pickup_ts, {do} AS dropoff_ts,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
           list_filter([
               CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'passengers' END,
               CASE WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'min_distance' END,
               CASE WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance > 100 THEN 'max_distance' END,
               CASE WHEN {dur} IS NULL OR {dur} > 86400 THEN 'duration' END,
               CASE WHEN NOT ({pu} >= TIMESTAMP '2024-01-01 00:00:00' AND {pu} < TIMESTAMP '2025-01-01 00:00:00')
                    THEN 'pickup_year' END
           ], lambda x: x IS NOT NULL) AS failed_rules
    FROM {fleet}_raw
) WHERE len(failed_rules) > 0"""


QUARANTINE_REJECTED_TRIPS = (
    f"WITH {_raw_ctes()}"
    + _quarantine("yellow", "yellow_taxi", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    + "\nUNION ALL"
    + _quarantine("green", "green_taxi", "lpep_pickup_datetime", "lpep_dropoff_datetime")
    + "\n"
)

LARGEST_TRIP_PER_MONTH = f"""WITH {_trips_ctes()}
SELECT vehicle_type, month, trip_co2_kgs, trip_distance, n FROM (
    SELECT vehicle_type, month_of_year AS month, trip_co2_kgs, trip_distance,
           COUNT(*) OVER (PARTITION BY vehicle_type, month_of_year) AS n,
           ROW_NUMBER() OVER (PARTITION BY vehicle_type, month_of_year
                              ORDER BY trip_co2_kgs DESC NULLS LAST, trip_distance DESC NULLS LAST) AS r
    FROM trips
) WHERE r = 1
"""

DAILY_TOTALS = f"""WITH {_trips_ctes()}
SELECT vehicle_type, CAST(pickup_ts AS DATE) AS pickup_date, COUNT(*) AS trips, SUM(trip_co2_kgs) AS total_co2_kg
FROM trips GROUP BY 1, 2
"""

HOUR_DAY_MATRIX = f"""WITH {_trips_ctes()}
SELECT vehicle_type, day_of_week, hour_of_day, AVG(trip_co2_kgs) AS mean_kg, COUNT(*) AS n
FROM trips GROUP BY 1, 2, 3
"""

CLEAN_AUDIT_BY_MONTH = f"""WITH {_clean_ctes()},
raw_counts AS (
    SELECT 'yellow_taxi' AS vehicle_type, year(tpep_pickup_datetime) AS y, month(tpep_pickup_datetime) AS m, COUNT(*) AS c
    FROM yellow_raw GROUP BY 2, 3
    UNION ALL
    SELECT 'green_taxi', year(lpep_pickup_datetime), month(lpep_pickup_datetime), COUNT(*) FROM green_raw GROUP BY 2, 3
),
clean_counts AS (
    SELECT 'yellow_taxi' AS vehicle_type, year(tpep_pickup_datetime) AS y, month(tpep_pickup_datetime) AS m, COUNT(*) AS c
    FROM yellow_clean GROUP BY 2, 3
    UNION ALL
    SELECT 'green_taxi', year(lpep_pickup_datetime), month(lpep_pickup_datetime), COUNT(*) FROM green_clean GROUP BY 2, 3
)
SELECT r.vehicle_type, CAST(r.y AS BIGINT) AS pickup_year, CAST(r.m AS BIGINT) AS pickup_month,
       r.c AS raw_rows, COALESCE(c.c, 0) AS clean_rows
FROM raw_counts r LEFT JOIN clean_counts c
  ON r.vehicle_type = c.vehicle_type AND r.y IS NOT DISTINCT FROM c.y AND r.m IS NOT DISTINCT FROM c.m
"""

AVG_SPEED_BY_HOUR = f"""WITH {_trips_ctes()}
SELECT vehicle_type, hour_of_day, COUNT(*) AS trips, COUNT(avg_mph) AS timed_trips, AVG(avg_mph) AS mean_mph
FROM trips GROUP BY 1, 2
"""

_STREAM_YELLOW = f"""
landed AS (
    SELECT * FROM yellow_tripdata
    UNION ALL
    SELECT VENDOR_ID, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, CAST(PASSENGER_COUNT AS BIGINT),
           TRIP_DISTANCE, RATECODE_ID, STORE_AND_FWD_FLAG, PU_LOCATION_ID, DO_LOCATION_ID, PAYMENT_TYPE,
           FARE_AMOUNT, EXTRA, MTA_TAX, TIP_AMOUNT, TOLLS_AMOUNT, IMPROVEMENT_SURCHARGE, TOTAL_AMOUNT,
           CONGESTION_SURCHARGE, AIRPORT_FEE
    FROM yellow_tripdata_late
),
yellow_clean AS (SELECT DISTINCT * FROM landed WHERE {_clean_where('tpep_pickup_datetime', _DUR_Y)}),
trips AS ({_enriched_select('yellow', 'yellow_taxi', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', _factor('yellow_taxi'), 1)}
    FROM yellow_clean
)"""

STREAM_CLEAN_TRIPS = f"""WITH {_STREAM_YELLOW}
SELECT * FROM yellow_clean
"""

STREAM_MONTHLY_TOTALS = f"""WITH {_STREAM_YELLOW}
SELECT month_of_year AS month, COUNT(*) AS trips, SUM(trip_co2_kgs) AS total_co2_kg
FROM trips GROUP BY month_of_year
"""

STREAM_EMISSIONS_EXTREMES = f"""WITH {_STREAM_YELLOW},{_PERIODS_LONG},{_EXTREMES_LONG}
SELECT kind, role, period, label, mean_kg, n FROM labelled
"""

SCHEMA_DRIFT_REPORT = """WITH cols AS (
    SELECT table_name, lower(column_name) AS column_key, ordinal_position AS pos,
           CASE data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ' ELSE data_type END AS t
    FROM information_schema.columns
    WHERE table_name IN ('yellow_tripdata', 'yellow_tripdata_late')
),
a AS (SELECT * FROM cols WHERE table_name = 'yellow_tripdata'),
b AS (SELECT * FROM cols WHERE table_name = 'yellow_tripdata_late')
SELECT COALESCE(a.column_key, b.column_key) AS column_key, a.t AS first_type, b.t AS second_type,
       COALESCE(a.pos = b.pos, false) AS same_position,
       COALESCE(a.t <> b.t, false) AS needs_cast
FROM a FULL OUTER JOIN b ON a.column_key = b.column_key
"""

ZONE_MONTHLY_CO2 = f"""WITH {_clean_ctes()},
zones AS (
    SELECT 'yellow_taxi' AS vehicle_type, pu_location_id, CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
           trip_distance * {_factor('yellow_taxi')} / 1000.0 AS kg
    FROM yellow_clean
    UNION ALL
    SELECT 'green_taxi', pu_location_id, CAST(month(lpep_pickup_datetime) AS BIGINT),
           trip_distance * {_factor('green_taxi')} / 1000.0
    FROM green_clean
)
SELECT vehicle_type, pu_location_id, month, COUNT(*) AS trips, SUM(kg) AS total_co2_kg
FROM zones GROUP BY 1, 2, 3
"""

# Job name -> reference SQL, for the jobs whose result the SQL states exactly.
BY_JOB = {
    "fleet_monthly_co2": FLEET_MONTHLY_CO2,
    "load_trips": LOAD_TRIPS,
    "load_emissions_lookup": LOAD_EMISSIONS_LOOKUP,
    "clean_trips": CLEAN_TRIPS,
    "enrich_trips": ENRICH_TRIPS,
    "enrich_trips_joined": ENRICH_TRIPS_JOINED,
    "check_enriched_trips": CHECK_ENRICHED_TRIPS,
    "emissions_report": EMISSIONS_REPORT,
    "emissions_end_to_end": EMISSIONS_END_TO_END,
    "ingest_new_trip_files": INGEST_NEW_TRIP_FILES,
    "incremental_clean_trips": INCREMENTAL_CLEAN_TRIPS,
    "append_trip_file": APPEND_TRIP_FILE,
    "replace_stage_table": REPLACE_STAGE_TABLE,
    "clean_trips_multi_year": CLEAN_TRIPS_MULTI_YEAR,
    "scan_trip_file": SCAN_TRIP_FILE,
    "scan_monthly_files": SCAN_MONTHLY_FILES,
    "union_all_files": UNION_ALL_FILES,
    "table_exists": TABLE_EXISTS,
    "tag_vehicle_type": TAG_VEHICLE_TYPE,
    "filter_passengers": FILTER_PASSENGERS,
    "filter_min_distance": FILTER_MIN_DISTANCE,
    "filter_max_distance": FILTER_MAX_DISTANCE,
    "filter_max_duration": FILTER_MAX_DURATION,
    "filter_pickup_year": FILTER_PICKUP_YEAR,
    "filter_lookup_key": FILTER_LOOKUP_KEY,
    "lookup_scalar": LOOKUP_SCALAR,
    "lookup_join": LOOKUP_JOIN,
    "dedupe_rows": DEDUPE_ROWS,
    "row_count": ROW_COUNT,
    "raw_rule_violations": RAW_RULE_VIOLATIONS,
    "clean_counts": CLEAN_COUNTS,
    "clean_checks": CLEAN_CHECKS,
    "check_not_null": CHECK_NOT_NULL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "duration_seconds": DURATION_SECONDS,
    "trip_co2_kgs": TRIP_CO2_KGS,
    "avg_mph": AVG_MPH,
    "trip_calendar_parts": TRIP_CALENDAR_PARTS,
    "period_labels": PERIOD_LABELS,
    "format_measures": FORMAT_MEASURES,
    "avg_co2_by_period": AVG_CO2_BY_PERIOD,
    "largest_trip": LARGEST_TRIP,
    "rank_periods": RANK_PERIODS,
    "heaviest_lightest_hour": HEAVIEST_LIGHTEST_HOUR,
    "heaviest_lightest_day": HEAVIEST_LIGHTEST_DAY,
    "heaviest_lightest_week": HEAVIEST_LIGHTEST_WEEK,
    "heaviest_lightest_month": HEAVIEST_LIGHTEST_MONTH,
    "emissions_extremes": EMISSIONS_EXTREMES,
    "monthly_series": MONTHLY_SERIES,
    "monthly_series_wide": MONTHLY_SERIES_WIDE,
    "quarantine_rejected_trips": QUARANTINE_REJECTED_TRIPS,
    "largest_trip_per_month": LARGEST_TRIP_PER_MONTH,
    "daily_totals": DAILY_TOTALS,
    "hour_day_matrix": HOUR_DAY_MATRIX,
    "clean_audit_by_month": CLEAN_AUDIT_BY_MONTH,
    "avg_speed_by_hour": AVG_SPEED_BY_HOUR,
    "stream_clean_trips": STREAM_CLEAN_TRIPS,
    "stream_monthly_totals": STREAM_MONTHLY_TOTALS,
    "stream_emissions_extremes": STREAM_EMISSIONS_EXTREMES,
    "emissions_report_iso_week": EMISSIONS_REPORT_ISO_WEEK,
    "emissions_extremes_multi_year": EMISSIONS_EXTREMES_MULTI_YEAR,
    "monthly_series_multi_year": MONTHLY_SERIES_MULTI_YEAR,
    "check_week_range_multi_year": CHECK_WEEK_RANGE_MULTI_YEAR,
    "schema_drift_report": SCHEMA_DRIFT_REPORT,
    "clean_trips_partitioned": CLEAN_TRIPS_PARTITIONED,
    "zone_monthly_co2": ZONE_MONTHLY_CO2,
}
