"""Version-history operators: as-of filters and the version-matching interval join.

History tables hold one row per version with a validity interval closed at both ends.  A
child row (vehicle, coverage, driver) is chosen as of the evaluation date; the parent
policy row it belongs to is the version in effect at the *end* of the child row:
``parent.beg < child.end <= parent.end``.  This is deliberately not an as-of join: an
open child row meets the newest parent version, even one written after the date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_timestamp(d: str | dt.date | dt.datetime) -> Column:
    """A date (taken as midnight) or timestamp literal of type ``timestamp_ntz``."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return F.lit(d).cast("timestamp_ntz")


def as_date(d: str | dt.date) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def covers(beg: Column | str, end: Column | str, at: str | dt.date | dt.datetime) -> Column:
    """``beg <= at <= end``; a NULL bound fails."""
    t = as_timestamp(at)
    b = F.col(beg) if isinstance(beg, str) else beg
    e = F.col(end) if isinstance(end, str) else end
    return (b <= t) & (e >= t)


def in_term(eff: Column | str, exp: Column | str, at: str | dt.date) -> Column:
    """A policy term covers ``at`` when ``eff <= at < exp`` (dates)."""
    d = as_date(at)
    e = F.col(eff) if isinstance(eff, str) else eff
    x = F.col(exp) if isinstance(exp, str) else exp
    return (e <= d) & (x > d)


def match_versions(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    parent_beg: str,
    parent_end: str,
    child_end: str,
    how: str = "inner",
) -> DataFrame:
    """Pair each child version with the parent versions in effect at the child's end.

    Equal ``key`` and ``parent_beg < child_end <= parent_end``.  The equality lets Spark
    plan a shuffled (or, for a small parent, broadcast) join with the interval as a
    residual condition; a key with very many child rows is split by adaptive skew-join
    handling rather than landing in one task.  Column names of the two sides must not
    collide apart from ``key``; the result keeps one ``key`` column.
    """
    p = parent.alias("_p")
    c = child.alias("_c")
    cond = (
        (F.col(f"_p.{key}") == F.col(f"_c.{key}"))
        & (F.col(f"_p.{parent_beg}") < F.col(f"_c.{child_end}"))
        & (F.col(f"_p.{parent_end}") >= F.col(f"_c.{child_end}"))
    )
    joined = p.join(c, cond, how)
    others = [F.col(f"_p.{n}") for n in parent.columns if n != key] + [
        F.col(f"_c.{n}") for n in child.columns if n != key
    ]
    key_col = (
        F.col(f"_p.{key}") if how in ("inner", "left", "left_outer") else F.coalesce(
            F.col(f"_p.{key}"), F.col(f"_c.{key}")
        )
    )
    return joined.select(key_col.alias(key), *others)
