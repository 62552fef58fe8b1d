"""Ranked word search by the best position algorithm.

Every query term has a list of the documents that hold it, by falling impact on their scores.  The
lists of a query are read side by side from the top.  Each document met is looked up directly in
all of them, which also marks the places it has there.  A list's best position is the last one
before which every place has been seen, by whatever way.  A document not met so far can score no
more than the impacts at these positions add up to, so reading stops once that is below the
k-th best score.

Spark counts terms over all documents first.  The documents are then searched in parts, each with
lists of its own but weights of the whole collection, and the parts' best documents are merged."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.storage import stored
from ratebook.llm.text_columns import column, text_bytes, with_text_results
from ratebook.llm.word_hashes import LOWER

# ASCII letters and digits and everything beyond ASCII.
TERM_BYTES = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
# Share of a document's length in the damping of its term counts, in percent.
LENGTH_PERCENT = 75
# Entries of the lists that a task holds at a time.
PART_ENTRIES = 2_000_000
# Query text that is searched for at a time; tasks get its terms.
QUERY_BYTES = 16 << 20
# Places of each list that are read in one step; it doubles from step to step.
FIRST_STEP = 32


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, one after the other, and where each text's begin (with the end)."""
    data, offsets = text_bytes(texts)
    inside = TERM_BYTES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # Only term bytes are kept, so a term ends where the next begins.
    kept = LOWER[data[inside]]
    before = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    ends = np.append(before[starts], len(kept)).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return terms, np.searchsorted(starts, offsets)


def term_counts(texts: pa.Array, wanted: pa.Array) -> list[pa.Array]:
    """Per text: how many terms it has, and the places in ``wanted`` and counts of those it holds."""
    terms, first = terms_of(texts)
    term = pc.fill_null(pc.index_in(terms, value_set=wanted), -1).to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    pair, times = np.unique((text * (len(wanted) + 1) + term)[term >= 0], return_counts=True)
    ends = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * (len(wanted) + 1)).astype(np.int32))
    term = (pair % (len(wanted) + 1)).astype(np.int32)
    return [pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, pa.array(term)), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))]


@dataclass
class Collection:
    """What scores need to know of all documents: how many have terms, the terms they have together,
    and the weight of every query term."""

    documents: int
    terms: int
    weights: np.ndarray

    @staticmethod
    def of(documents: int, terms: int, holding: np.ndarray) -> Collection:
        """``holding`` counts the documents with each term; rare terms weigh more."""
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        return Collection(documents, terms, np.array(weights, np.int64))

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term that a document of this length holds so many times adds to its score."""
        damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * self.documents // max(self.terms, 1)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping))


class ImpactLists:
    """For every term the documents that hold it, by falling impact and for direct access."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((doc, term))
        self.at = np.searchsorted(term[order], np.arange(terms + 1))
        self.docs, self.impacts = doc[order], impact[order]
        falling = np.lexsort((self.docs, -self.impacts, term[order]))
        self.falling = falling - self.at[term[order][falling]]  # the list's entries from the top
        self.place = np.empty(len(falling), np.int64)
        self.place[falling] = np.arange(len(falling)) - self.at[term[order][falling]]

    def best(self, query: list[tuple[int, int]], k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest scores above 0 and these scores; ties go to smaller ids.

        A query is a list of terms and how often each counts."""
        lists = [(self.docs[a:b], self.impacts[a:b] * n, self.falling[a:b], self.place[a:b], np.zeros(b - a + 1, bool)) for t, n in query for a, b in [self.at[t : t + 2]] if b > a]
        best = [0] * len(lists)  # how many places from the top have all been seen
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        met, read, step = np.zeros(0, np.int64), 0, FIRST_STEP
        while any(n < len(entry[0]) for n, entry in zip(best, lists)):
            new = np.unique(np.concatenate([own[falling[read : read + step]] for own, _, falling, _, _ in lists]))
            new = np.setdiff1d(new, met, assume_unique=True)
            met = np.union1d(met, new)
            read, step = read + step, 2 * step
            total, most = np.zeros(len(new), np.int64), 0
            for i, (own, impact, falling, place, seen) in enumerate(lists):
                at = np.minimum(np.searchsorted(own, new), len(own) - 1)
                held = own[at] == new
                total[held] += impact[at[held]]
                seen[place[at[held]]] = True
                best[i] += int(np.argmin(seen[best[i] :]))  # the mark behind the last place stays unset
                most += int(impact[falling[best[i] - 1]]) if best[i] < len(own) else 0
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
            order = np.lexsort((ids[docs], -scores))[:k]
            docs, scores = docs[order], scores[order]
            # A document not met yet could still draw level with the k-th, and win by its id.
            if len(docs) == k and most < scores[-1]:
                break
        return docs[scores > 0], scores[scores > 0]


def _search(collection: Collection, queries: list[tuple[int, list[tuple[int, int]]]], k: int):
    """The function of a task's documents: the best of every part of them for each query."""

    def answer(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        held = table["terms"].chunk(0)
        doc = np.repeat(np.arange(len(held)), np.diff(np.asarray(held.offsets)))
        term, times = (table[c].chunk(0).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        lists = ImpactLists(term, doc, collection.impacts(term, times, table["n_terms"].to_numpy()[doc]), len(collection.weights))
        ids, found = table["doc_id"].to_numpy(), []
        for query, terms in queries:
            docs, scores = lists.best(terms, k, ids)
            found.append((np.full(len(docs), query), ids[docs], scores))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query", "doc_id", "score"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        waiting, entries = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                entries += len(batch.column("terms").flatten())
            if entries >= PART_ENTRIES:
                yield answer(waiting)
                waiting, entries = [], 0
        if waiting:
            yield answer(waiting)

    return run


def _best_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for items whose texts are few enough to be sent to every task."""
    spark = docs.sparkSession
    asked = items.toArrow()
    terms, first = terms_of(asked["text"].combine_chunks())
    coded = terms.dictionary_encode()
    wanted, index = coded.dictionary, coded.indices.to_numpy()
    queries = [(i, sorted(Counter(index[a:b].tolist()).items())) for i, (a, b) in enumerate(zip(first, first[1:])) if b > a]
    kind = items.schema["item_id"].dataType.simpleString()
    if not queries:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    shared = spark.sparkContext.broadcast(wanted.to_pylist())

    def counting():
        known = pa.array(shared.value, pa.binary())
        return lambda texts: term_counts(texts, known)

    rows = docs.select(column("doc_id").cast("long").alias("doc_id"), "text")
    counted = stored(with_text_results(rows, "text", "n_terms long, terms array<int>, times array<int>", counting, keep_text=False).where("n_terms > 0"), "term-counts")
    size = counted.agg(F.count("*"), F.sum("n_terms")).first()
    if not size[0]:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    # One row for each query term at most.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    documents = np.zeros(len(wanted), np.int64)
    documents[holding["term"].to_numpy()] = holding["count"].to_numpy()
    task = spark.sparkContext.broadcast((Collection.of(size[0], size[1], documents), queries))

    def run(batches):
        yield from _search(*task.value, k)(batches)

    found = counted.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).mapInArrow(run, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(asked))), "item_id": asked["item_id"]}))
    return ranked.join(names, "query").select(F.col("item_id").cast(kind), "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents that score highest for each item's words.

    Scores are whole numbers: a term's weight times its damped count, for every term of the item,
    repeats included.  Documents that score 0 are left out; ties go to the smaller ``doc_id``.
    Null texts have no terms.  Repeated rows of ``docs`` are documents of their own; equal items
    count once, and different texts of one item are one query.  Rows without ``doc_id`` count but
    are not found.  Items are searched in blocks of at most about ``query_bytes`` of text."""
    rows = docs.select(column(doc_id).alias("doc_id"), column(text_column).alias("text"))
    texts = items.select(column(item_id).alias("item_id"), F.coalesce(column(item_text).cast("string"), F.lit("")).alias("text")).distinct()
    asked = texts.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // query_bytes))
    found = _best_documents(rows, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == 0), k)
    for block in range(1, blocks):
        found = found.union(_best_documents(rows, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k))
    return found
