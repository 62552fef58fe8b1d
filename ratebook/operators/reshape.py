"""Pivots and unpivots over explicit value lists, and dealing rows out before wide aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """``df`` dealt by ``keys`` over all of the session's shuffle partitions, or ``times`` as many.

    Adaptive execution merges the partitions of a join by their compressed size.  Version rows
    compress so well that a merged partition holds millions of them, and an aggregation right
    after the join would keep all their groups in one task's memory.  Partitions dealt out here
    are not merged.
    """
    return df.repartition(times * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def pivot_measures(
    df: DataFrame,
    grain: list[str],
    pivot_col: str,
    values: list[str],
    measures: dict[str, str],
    extra: list | tuple = (),
) -> DataFrame:
    """One row per ``grain`` with a ``<value>_<suffix>`` column per pivot value and measure.

    ``measures`` maps a source column to its suffix; each cell is the greatest non-NULL
    value among the group's rows with that pivot value.  The aggregation is an ordinary
    hash aggregate with map-side partial aggregation (conditional ``max`` per cell), so no
    group is collected in one place.  Values not listed are ignored.  ``extra`` adds
    further aggregate columns to the same pass.
    """
    aggs = []
    for v in values:
        hit = F.col(pivot_col) == F.lit(v)
        for src, suffix in measures.items():
            aggs.append(F.max(F.when(hit, F.col(src))).alias(f"{v}_{suffix}"))
    return df.groupBy(*grain).agg(*aggs, *extra)


def unpivot_columns(
    df: DataFrame, ids: list[str], columns: list[str], name: str, value: str, drop_nulls: bool = False
) -> DataFrame:
    out = df.unpivot(ids, columns, name, value)
    return out.filter(F.col(value).isNotNull()) if drop_nulls else out
