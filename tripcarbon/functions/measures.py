"""Per-trip measures: CO2 mass, average speed and their report text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_co2_kgs(miles: Column | str, grams_per_mile: Column | str) -> Column:
    """Kilograms of CO2: miles times the grams-per-mile factor, divided by 1000.

    Multiplies first, then divides, in double precision. Passengers do not
    matter; a NULL factor or distance gives NULL, NaN stays NaN.
    """
    return (_col(miles).cast("double") * _col(grams_per_mile).cast("double")) / F.lit(1000.0)


def avg_mph(miles: Column | str, duration_s: Column | str) -> Column:
    """Miles per hour, NULL unless the trip lasted a positive number of seconds.

    The guard keeps ANSI mode from raising on a zero duration and keeps
    negative durations from giving negative speeds. There is no upper limit.
    Python floats keep the arithmetic in double (a SQL ``3600.0`` literal
    would be a decimal and round differently).
    """
    d = _col(duration_s)
    return F.when(d > 0, _col(miles).cast("double") / (d.cast("double") / F.lit(3600.0)))


def fixed_decimals(x: Column | str, places: int) -> Column:
    """Text of ``x`` rounded to ``places`` decimals, always with that many digits.

    Rounds the stored binary value to the nearest, exact halves away from
    zero: 36.85885 is stored a little below that half, so it gives 36.8588.
    No thousands separator; negative values carry a leading '-'; NULL gives
    NULL. Values from 1e12 on are formatted by Java.
    """
    value = _col(x).cast("double")
    size, unit = F.abs(value), 10**places
    whole = F.floor(size)
    part = size - whole
    # The part behind the point as a whole number of 2**-62 or, if small, 2**-72: no digit of it is lost.
    small = part < 2.0**-9
    number = F.when(small, part * 2.0**72).otherwise(part * 2.0**62).cast("long").cast("decimal(20,0)")
    scale = F.when(small, F.lit(Decimal(2**73))).otherwise(F.lit(Decimal(2**63))).cast("decimal(23,0)")
    doubled = number * F.lit(Decimal(2 * unit)) + (scale / 2).cast("decimal(23,0)")
    rounded = ((doubled - doubled % scale) / scale).cast("long") + whole * unit
    digits = F.concat((F.floor(rounded / unit)).cast("string"), F.lit("."), F.lpad((rounded % unit).cast("string"), places, "0"))
    exact = F.concat(F.when(value < 0, "-").otherwise(""), digits)
    return F.when(size < 1e12, exact).when(value.isNotNull(), F.format_string(f"%.{places}f", value))
