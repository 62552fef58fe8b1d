"""Column layouts driven by an ordered template of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_to_template(df: DataFrame, names: list[str], blank: str = "") -> DataFrame:
    """Exactly the template's columns in order; absent ones are ``blank``, extras go."""
    have = {c: c for c in df.columns}
    cols = []
    for n in names:
        if n in have:
            cols.append(F.col(f"`{n}`").alias(n))
        else:
            cols.append(F.lit(blank).alias(n))
    return df.select(*cols)


def order_present_columns(df: DataFrame, names: list[str], ignore_case: bool = True) -> DataFrame:
    """The template's columns that exist, in template order, named as in the template."""
    lookup = {(c.lower() if ignore_case else c): c for c in df.columns}
    cols = []
    for n in names:
        src = lookup.get(n.lower() if ignore_case else n)
        if src is not None:
            cols.append(F.col(f"`{src}`").alias(n))
    return df.select(*cols)
