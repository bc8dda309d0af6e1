"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value, precision: int = 20, scale: int = 2) -> Column:
    return F.lit(value).cast(f"decimal({precision},{scale})")


def item_gmv() -> Column:
    """GMV of an item row: price plus freight."""
    return F.col("price") + F.col("freight_value")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end (end - start), NULL if either is NULL."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from start to end, floored (23 hours late is day 0, 1 hour early is day -1)."""
    return F.floor(seconds_between(start, end) / F.lit(86400)).cast("int")


def rounded_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days, rounded half away from zero."""
    return F.round(seconds_between(start, end) / F.lit(86400.0), 0)


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Difference of calendar dates, end date minus start date."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_half_up(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def round_half_even(c: Column, digits: int) -> Column:
    return F.bround(c, digits)


def trim_all(c: Column | str) -> Column:
    """Strip every leading and trailing white-space character (Unicode spaces, tabs, CR, LF)."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$", "")


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km (haversine, atan2 form)."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlng = F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * 6371.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1) - a))


SQRT_2PI = math.sqrt(2 * math.pi)
