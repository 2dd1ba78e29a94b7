"""Time expressions on wall-clock (``TIMESTAMP_NTZ``) trip timestamps.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation and never depends on the session time zone:
trip times are New York wall-clock readings stored without a zone, and a
trip that crosses a daylight-saving change must still last what its two
readings say.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest instant Spark can hold. Measuring from here keeps every offset
# positive, so truncating an offset to whole seconds is the same as flooring it.
_FLOOR_BASE = "0001-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; folded to a constant by the optimizer."""
    return F.lit(text).cast("timestamp_ntz")


def whole_seconds(ts: Column | str) -> Column:
    """Seconds since 0001-01-01, floored: the wall-clock reading cut to the second."""
    return (_col(ts) - ntz(_FLOOR_BASE)).cast("long")


def whole_minutes(ts: Column | str) -> Column:
    """Minutes since 0001-01-01, floored."""
    return F.floor(whole_seconds(ts) / 60)


def minute_start(minute: Column | str) -> Column:
    """The wall-clock time at which a minute counted by ``whole_minutes`` begins."""
    return ntz(_FLOOR_BASE) + F.make_dt_interval(mins=_col(minute).cast("int"))


def duration_seconds(pickup: Column | str, dropoff: Column | str) -> Column:
    """Whole-second boundaries crossed from pickup to dropoff.

    Each reading is floored to the second and the two are subtracted, so
    00.9 s to 01.1 s is 1 and 00.1 s to 00.9 s is 0. A dropoff before the
    pickup gives a negative value and a NULL reading gives NULL. NTZ minus
    NTZ is a plain day-time interval, so no time zone takes part.
    """
    return whole_seconds(dropoff) - whole_seconds(pickup)


def in_years(ts: Column | str, first_year: int, last_year: int) -> Column:
    """Half-open range test ``[first_year-01-01, (last_year+1)-01-01)``.

    Written as a range on the raw column rather than ``year(ts) = y`` so
    that Parquet row-group statistics can skip data (the range is pushed
    to the scan; a function of the column is not).
    """
    c = _col(ts)
    return (c >= ntz(f"{first_year:04d}-01-01 00:00:00")) & (
        c < ntz(f"{last_year + 1:04d}-01-01 00:00:00")
    )


def pickup_year(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("long")


def month_of_year(ts: Column | str) -> Column:
    """1 to 12."""
    return F.month(_col(ts)).cast("long")


def hour_of_day(ts: Column | str) -> Column:
    """0 to 23."""
    return F.hour(_col(ts)).cast("long")


def day_of_week(ts: Column | str) -> Column:
    """0 is Sunday and 6 is Saturday (Spark's ``dayofweek`` starts Sunday at 1)."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


def week_iso(ts: Column | str) -> Column:
    """ISO 8601 week number, 1 to 53, without the ISO year.

    2024-12-30 is week 1 and 2021-01-01 is week 53.
    """
    return F.weekofyear(_col(ts)).cast("long")


def week_of_year(ts: Column | str, week_base: int = 0) -> Column:
    """ISO week shifted so that the first week is ``week_base``.

    ``week_base=0`` gives weeks 0-52 (the report's numbering), ``1`` gives
    plain ISO weeks 1-53.
    """
    return (F.weekofyear(_col(ts)) - (1 - week_base)).cast("long")
