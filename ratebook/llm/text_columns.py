"""Applies vectorised functions to a text column, batch by batch, beside all other columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text that one call of a function gets, unless a single text is longer.  Array steps
# hold some hundred bytes for each byte of text, and are fastest while these stay in the cache.
SLICE_BYTES = 512 << 10


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named c0, c1, ..., so that results beside them cannot clash."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])


def named_again(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows made of ``numbered(docs)``, under their own names."""
    return rows.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins (with the end)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def row_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``slice_bytes``."""
    _, at = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + slice_bytes, "right")) - 1)
        yield start, stop
        start = stop


def give_back_memory() -> None:
    """Return freed memory to the system; Python workers live on from task to task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def with_text_results(
    docs: DataFrame,
    text: str,
    results: str,
    function: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep_text: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with the columns ``results`` (a DDL schema) that a function makes of each text.

    ``function()`` runs once per task and returns the function of a batch of texts.  A null
    text counts as empty.  A result replaces a column of the same name, in any letter case."""
    new = StructType.fromDDL(results)
    names = {f.name.lower() for f in new}
    keep = [c for c in docs.columns if c.lower() not in names and (keep_text or c != text)]
    inner = docs.select(*[column(c).alias(f"c{i}") for i, c in enumerate(keep)], F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))
    fields = [f for f in inner.schema if f.name != "text"]
    schema = StructType(fields + [type(f)(f"r{i}", f.dataType, True) for i, f in enumerate(new)])
    labels = schema.names

    def run(batches):
        apply = function()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, stop in row_slices(texts, slice_bytes):
                kept = [batch.column(i).slice(start, stop - start) for i in range(len(fields))]
                yield pa.RecordBatch.from_arrays(kept + apply(texts.slice(start, stop - start)), names=labels)
            give_back_memory()

    out = inner.mapInArrow(run, schema)
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)], *[F.col(f"r{i}").alias(f.name) for i, f in enumerate(new)])
