"""Numbering rows within a group without sending a whole group to one task.

``F.row_number().over(Window.partitionBy(key))`` buffers each group in a single task; a
fleet policy holding a large share of all vehicles would then be sorted by one core.
``number_within`` can instead cut groups into pieces by the value of the leading sort column,
number rows inside each (group, piece), and add the sizes of the group's earlier pieces.

A row's piece follows from its own values and from cut points that are fixed once, so every
part of a plan, and every recomputed task, puts it in the same piece.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_PIECES = 32


def _piece(df: DataFrame, leading: str | None, descending: bool, pieces: int) -> Column:
    """The piece of a row, ascending in the sort order: nulls first, or last if descending."""
    if leading is None or pieces < 2:
        return F.lit(0)
    shares = [i / pieces for i in range(1, pieces)]
    cuts = df.agg(F.percentile_approx(leading, shares, 1000)).first()[0] or []
    above = reduce(lambda n, cut: n + (F.col(leading) > F.lit(cut)).cast("int"), sorted(set(cuts)), F.lit(0))
    return F.coalesce(-above, F.lit(1)) if descending else F.coalesce(above, F.lit(-1))


def number_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "ordinal",
    count_name: str | None = None,
    partitions: int | None = None,
    leading: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group in ``order``.

    ``order`` must be a total order for reproducible results (rows equal on every order
    column get consecutive numbers in either order).  With ``count_name`` the group's row
    count is added too.

    ``leading`` names the numeric column that ``order`` begins with (nulls first, or
    ``descending`` with nulls last); groups are then cut by it into at most ``partitions``
    pieces, so that a hot group is spread over several tasks.
    """
    numbered, _ = number_and_count(df, keys, order, name, count_name, partitions, leading, descending)
    return numbered


def number_and_count(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "ordinal",
    count_name: str | None = None,
    partitions: int | None = None,
    leading: str | None = None,
    descending: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """``number_within`` plus a (keys, count) table with one row per group."""
    count_name = count_name or "_count"
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_piece", _piece(df, leading, descending, min(n, MOST_PIECES)))
    numbered = cut.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_piece").orderBy(*order)))
    pieces = cut.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.withColumn(count_name, F.sum("_n").over(Window.partitionBy(*keys)).cast("int"))
    out = numbered.join(offsets.select(*keys, "_piece", "_offset", count_name), [*keys, "_piece"], "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
    out = out.drop("_piece", "_local", "_offset")
    if count_name == "_count":
        out = out.drop("_count")
    counts = pieces.groupBy(*keys).agg(F.sum("_n").cast("int").alias(count_name))
    return out, counts
