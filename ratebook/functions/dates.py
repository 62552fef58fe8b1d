"""Date arithmetic used by the driver and policy rating inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.keys import col

DAYS_PER_FOUR_YEARS = 1461  # 4 x 365.25


def half_years(start: Column | str, end: Column | str) -> Column:
    """Years from ``start`` to ``end`` (days / 365.25), rounded down to a half year.

    Computed as floor(days * 8 / 1461) / 2, exact in integer arithmetic; NULL date gives NULL.
    """
    days = F.datediff(col(end), col(start)).cast("bigint")
    halves = F.floor((days * 8).cast("double") / DAYS_PER_FOUR_YEARS)
    return (halves.cast("decimal(20,0)") / 2).cast("decimal(6,1)")


def years_floor_and_nearest(start: Column | str, end: Column | str) -> tuple[Column, Column]:
    """(floor(y), nearest(y)) for y = days / 365.25, with halves rounded up, as bigints."""
    quarters = F.datediff(col(end), col(start)).cast("bigint") * 4
    whole = F.floor(quarters.cast("double") / DAYS_PER_FOUR_YEARS).cast("bigint")
    rest = quarters - whole * DAYS_PER_FOUR_YEARS
    nearest = F.when(rest * 2 < DAYS_PER_FOUR_YEARS, whole).otherwise(whole + 1)
    return whole, nearest


def age_alternative(age: Column | str) -> Column:
    """Whole years from age 25; below that, rounded down to a half year."""
    a = col(age)
    fl = F.floor(a)
    return (
        F.when(a >= 25, fl)
        .when(a < fl + F.lit(0.5).cast("decimal(2,1)"), fl)
        .otherwise(fl + F.lit(0.5).cast("decimal(2,1)"))
        .cast("decimal(6,1)")
    )


def months_between_whole(start: Column | str, end: Column | str) -> Column:
    """Calendar months from ``start`` to ``end``, less one if the day of month is not reached."""
    s, e = col(start), col(end)
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")
