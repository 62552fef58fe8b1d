"""The text-preparation operators applied to the tables of one folder.

Each function takes a session and a folder of ``<table>.parquet`` files, runs its operator over
the whole table and returns one row per document, page, conversation or match."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import chat_format, decontamination, hamming_search, html_text, lexical_search, overlap_join, personal_data, quality, repeated_text, token_files, toxicity, tree_encoding
from ratebook.llm.storage import new_folder

# Appended to every document of the token files.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def digest(value) -> F.Column:
    return F.sha2(value.cast("binary"), 256)


def _crc32_of_lists(batches):
    """Rows of (doc_id, start, n_tokens, tokens) with the checksum of the ids' bytes instead of them."""
    for batch in batches:
        tokens = batch.column(3)
        at = np.asarray(tokens.offsets)
        raw = memoryview(np.ascontiguousarray(np.asarray(tokens.values), "<u4").view(np.uint8))
        sums = [zlib.crc32(raw[a * 4 : b * 4]) for a, b in zip(at.tolist(), at[1:].tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise all documents into files in the shared folder and report what the files hold:
    each document's place in the token stream, its token count and a checksum of its ids."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, path, "documents"), folder, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), END_OF_DOCUMENT)
    files = token_files.token_positions(token_files.read_token_files(spark, folder))
    rows = files.select("doc_id", "start", "n_tokens", "tokens")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(_crc32_of_lists, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_round_trips(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    coded = tree_encoding.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), keep_text=False)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        digest(F.col("token_ids")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs, items = table(spark, path, "documents").select("doc_id", "text"), table(spark, path, "benchmark")
    found = decontamination.find_benchmark_passages(docs, items, keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words(F.col("leak_runs")).alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        digest(F.array_join("leak_items", ",")).alias("items_sha256"),
        (F.size("leak_runs") > 0).alias("contaminated"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, make their training examples and report what reads back: the turns
    from the formatted text, and the text that is trained on from the examples' targets."""
    formatted = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    whole = formatted.select(
        "conv_id",
        "formatted",
        "examples",
        F.size("turns").cast("long").alias("n_turns"),
        digest(every).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    examples = chat_format.training_examples(whole, "n_turns", "turns_sha256", "formatted_chars")
    target = F.struct("turn", chat_format.unescaped(F.col("target")).alias("text"))
    of_whole = [F.first(c).alias(c) for c in ("n_turns", "turns_sha256", "formatted_chars")]
    joined = examples.groupBy("conv_id").agg(F.array_sort(F.collect_list(target)).alias("targets"), *of_whole)
    trained = F.array_join("targets.text", "")
    return joined.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(trained).cast("long").alias("loss_chars"),
        digest(trained).alias("loss_sha256"),
        "formatted_chars",
    )


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all ids, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learnt from toxic labels outside the held-out fifth."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    labels = table(spark, path, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    toxic = docs.join(labels.where("toxic = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    model = toxicity.fit_toxicity(toxic, docs.where(~held_out(F.col("doc_id"))), toxicity.toxic_share(labels))
    scored = toxicity.with_toxicity(docs, model, keep_text=False)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality.fit_quality(docs), keep_text=False)
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("keep"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = html_text.with_main_text(table(spark, path, "pages").select("page_id", "url", "html"), keep_html=False)
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = table(spark, path, "embeddings").select("vec_id", "embedding")
    return hamming_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """The group of near copies of every document: four-word shingles, similarity of 0.85 or more."""
    return overlap_join.similar_documents(table(spark, path, "documents"), words=4, percent=85).drop("text_key")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur elsewhere too, with the rest as text and its digest."""
    cut = repeated_text.without_repeated_text(table(spark, path, "documents").select("doc_id", "text"), length=400)
    kept = F.col("kept")
    text = F.when(F.col("n_removed") > 0, repeated_text.as_text(kept)).otherwise(kept.cast("string"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", digest(kept).alias("kept_sha256"), text.alias("text"))


def personal_data_spans(spark: SparkSession, path: str) -> DataFrame:
    """The personal data in every document: counts of the plain kinds, a digest of their places, and all spans."""
    found = personal_data.find_personal_data(table(spark, path, "documents").select("doc_id", "text"), keep_text=False)

    def of_kind(kind: str) -> F.Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("personal", lambda s: s["kind"].isin(*personal_data.PLAIN_KINDS))
    counts = [of_kind(kind) for kind in personal_data.PLAIN_KINDS]
    return found.select("doc_id", *counts, digest(listed(plain)).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def documents_for_items(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical_search.best_documents(table(spark, path, "documents"), table(spark, path, "benchmark"))
