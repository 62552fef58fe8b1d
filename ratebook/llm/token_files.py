"""Tokenised corpora as Parquet files of token-id lists.

Each row holds one document: its id, its place in the whole stream of tokens, how many tokens
it has and the tokens themselves.  Ids are dictionary or delta encoded, row groups are kept
small and every page is indexed, so a reader can fetch some documents, or only the counts,
without touching the rest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.piece_encoding import ENCODED_BYTES, worker_encoder
from ratebook.llm.text_columns import column, with_text_results

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Tokenise every whole text and write ``doc_id, part, part_start, n_tokens, tokens``.

    Files and rows follow ascending ``doc_id`` (null first; equal ids by a hash of the text).
    ``end_id`` is appended to each document.  A null text counts as empty; an empty table
    gives files without rows; other columns are left out.  A document's place in the token
    stream is ``part_start`` plus the tokens of all earlier parts (see ``token_positions``)."""
    rows = docs.select(column(id_column).alias("doc_id"), F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def encoded():
        encoder, part, start = worker_encoder(tokenizer_path), TaskContext.get().partitionId(), 0

        def run(texts: pa.Array) -> list[pa.Array]:
            nonlocal start
            ids, at = encoder.encode(texts)
            if end_id is not None:
                ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            tokens = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids, pa.int32()))
            starts, start = start + at[:-1], start + int(at[-1])
            return [pa.array(np.full(len(texts), part, np.int32)), pa.array(starts), pa.array(np.diff(at)), tokens]

        return run

    (
        with_text_results(ordered, "text", "part int, part_start long, n_tokens long, tokens array<int>", encoded, keep_text=False, slice_bytes=ENCODED_BYTES)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """The rows of token files; a condition on ``doc_id`` or the counts skips row groups and pages."""
    files = spark.read.parquet(path)
    return files if where is None else files.where(where)


def token_positions(files: DataFrame) -> DataFrame:
    """Token files with ``start``: how many tokens all documents before this one have.

    Only one row per written part is gathered to add up the parts, and sent to every task."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens_in_part"))
    before = F.coalesce(F.sum("tokens_in_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("tokens_before"))
    return files.join(F.broadcast(starts), "part").withColumn("start", F.col("tokens_before") + F.col("part_start")).drop("tokens_before")
