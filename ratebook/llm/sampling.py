"""Bounded samples of rows for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.text_columns import column


def bounded_sample(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """All of a small table, or about ``rows`` rows chosen by a hash of ``keys``, never over twice that."""
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), *[column(k) for k in keys]), F.lit(1 << 20))
    return df.where(share < int(rows / total * (1 << 20)) + 1).limit(2 * rows)


def sampled_texts(docs: DataFrame, text_column: str, rows: int, id_column: str = "doc_id") -> DataFrame:
    """``text`` of a bounded sample of ``docs``.

    Ids, where there are any, are hashed with the texts, so copies of one text are drawn one by
    one and make up the same share of the sample as of the table."""
    ids = [column(id_column).alias("id")] if id_column in docs.columns else []
    texts = docs.select(*ids, column(text_column).alias("text"))
    return bounded_sample(texts, texts.columns, rows).select("text")
