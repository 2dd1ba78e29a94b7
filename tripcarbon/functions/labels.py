"""Labels the emissions report shows for hour, weekday and month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday abbreviations for day_of_week 0 (Sunday) to 6 (Saturday).
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Month abbreviations for month_of_year 1 (January) to 12 (December).
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup_label(value: Column, names: list[str], first: int) -> Column:
    """``names[value - first]`` when in range, otherwise the number as text."""
    table = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(first + i), F.lit(n))])
    return F.coalesce(F.try_element_at(table, value.cast("int")), value.cast("string"))


def hour_label(hour: Column | str) -> Column:
    """Hours shown as 1-24: hour 0 is '1' and 23 is '24'."""
    return (F.pmod(_col(hour), F.lit(24)) + 1).cast("string")


def day_label(day: Column | str) -> Column:
    """'Sun' to 'Sat' for 0-6; any other number is shown as itself."""
    return _lookup_label(_col(day), DAY_NAMES, 0)


def month_label(month: Column | str) -> Column:
    """'Jan' to 'Dec' for 1-12; any other number is shown as itself."""
    return _lookup_label(_col(month), MONTH_NAMES, 1)


def period_label(kind: Column | str, period: Column | str) -> Column:
    """Label of a period of the given kind ('hour', 'day', 'week' or 'month')."""
    k, p = _col(kind), _col(period)
    return (
        F.when(k == "hour", hour_label(p))
        .when(k == "day", day_label(p))
        .when(k == "month", month_label(p))
        .otherwise(p.cast("string"))
    )
