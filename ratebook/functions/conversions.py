"""Typed companions for text cells that mix numbers, flags and codes.

A rater reads numbers and booleans where a cell holds them and text elsewhere.  Spark
columns have one type, so the text column is kept and a typed companion is added beside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.keys import col

NUMERIC_TYPE = "decimal(18,6)"


def numeric_cell(c: Column | str) -> Column:
    """The cell's number when its trimmed text is one, else NULL (codes such as '1F' stay text)."""
    return F.trim(col(c)).try_cast(NUMERIC_TYPE)


def boolean_cell(c: Column | str) -> Column:
    """True for exactly 'TRUE', false for exactly 'FALSE', NULL for anything else."""
    v = col(c)
    return F.when(v == "TRUE", F.lit(True)).when(v == "FALSE", F.lit(False))


def rate_level_number(c: Column | str) -> Column:
    """Rate levels '2' and '3' as integers; other levels (such as 'P') give NULL."""
    v = col(c)
    return F.when(v.isin("2", "3"), v.cast("int"))


def with_companions(df: DataFrame, numeric: Sequence[str] = (), boolean: Sequence[str] = ()) -> DataFrame:
    """Add ``<name>_num`` for each present numeric column and ``<name>_flag`` for each
    present boolean column; absent names are skipped."""
    have = set(df.columns)
    cols = {f"{n}_num": numeric_cell(F.col(f"`{n}`")) for n in numeric if n in have}
    cols.update({f"{n}_flag": boolean_cell(F.col(f"`{n}`")) for n in boolean if n in have})
    return df.withColumns(cols) if cols else df


def numeric_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast each named text column to a number when every non-NULL cell parses as one.

    One aggregate counts the cells that fail per column; only those counts reach the
    driver.  Columns that are already numeric, absent or with a failing cell are left alone.
    """
    text = [n for n in names if n in df.columns and dict(df.dtypes)[n] == "string"]
    if not text:
        return df
    fails = df.agg(
        *[
            F.count_if(F.col(f"`{n}`").isNotNull() & numeric_cell(F.col(f"`{n}`")).isNull()).alias(f"f{i}")
            for i, n in enumerate(text)
        ]
    ).first()
    ok = [n for i, n in enumerate(text) if fails[f"f{i}"] == 0]
    return df.withColumns({n: numeric_cell(F.col(f"`{n}`")) for n in ok}) if ok else df
