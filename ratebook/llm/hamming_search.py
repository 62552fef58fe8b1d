"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred and turned by a learned rotation; the signs are their code.  Codes are cut
into substrings, each with an index of its own.  If two codes differ in at most r bits, one of
their m substrings differs in at most r // m: probing that close around each of a query's
substrings retrieves every code within the radius.  Those vectors are then ranked by their
exact distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.sampling import bounded_sample
from ratebook.llm.text_columns import column

SUBSTRING_BITS = 8
# Queries that every task gets at a time.
QUERY_BLOCK = 20_000
# Rows of one index.
INDEX_ROWS = 50_000


@dataclass
class BinaryCodes:
    """A centre, a rotation and the Hamming radius that finds the wanted share of neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes, one byte for each substring."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits of each row of a differ from b."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def fit_codes(vectors: np.ndarray, neighbours: int = 10, recall: float = 0.98, steps: int = 30, seed: int = 7) -> BinaryCodes:
    """Learn the rotation that brings the vectors closest to the corners of a cube, and the
    least radius that holds the share ``recall`` of the nearest neighbours within the sample."""
    size = vectors.shape[1]
    centre = vectors.mean(0)
    moved = vectors - centre
    axes = np.linalg.svd(moved.T @ moved)[0]
    bits = -(-size // SUBSTRING_BITS) * SUBSTRING_BITS
    projection = np.resize(axes.T, (bits, size)).T  # missing bits repeat the first axes, turned below
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0]
    reduced = moved @ projection
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
        turn = (left @ right).T
    codes = BinaryCodes(centre, projection @ turn, 0)
    encoded = codes.encode(vectors)
    needed = []
    for i in range(0, len(vectors), max(1, len(vectors) // 200)):
        apart = ((vectors - vectors[i]) ** 2).sum(1)
        apart[i] = np.inf
        nearest = np.argpartition(apart, min(neighbours, len(apart) - 1))[:neighbours]
        needed.append(distances(encoded[nearest], encoded[i]))
    codes.radius = int(np.quantile(np.concatenate(needed), recall, method="higher"))
    return codes


class SubstringIndex:
    """Rows by the value of each substring of their code."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.at = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        reach = radius // len(code)
        near = np.zeros(len(self.codes), bool)
        for value, order, at in zip(code, self.order, self.at, strict=True):
            for probe in np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ value) <= reach):
                near[order[at[probe] : at[probe + 1]]] = True
        rows = np.flatnonzero(near)
        return rows[distances(self.codes[rows], code) <= radius]


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, codes: BinaryCodes, k: int):
    """The k nearest indexed rows of each query, as (query, row id, distance)."""
    index, found = SubstringIndex(codes.encode(vectors)), []
    for query_id, query, code in zip(query_ids, queries, codes.encode(queries), strict=True):
        others = ids != query_id
        enough, radius = min(k, int(others.sum())), codes.radius
        rows = index.within(code, radius)
        rows = rows[others[rows]]
        while len(rows) < enough:
            radius += SUBSTRING_BITS
            rows = index.within(code, radius)
            rows = rows[others[rows]]
        apart = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
        if len(rows) > k:
            near = apart <= np.partition(apart, k - 1)[k - 1]
            rows, apart = rows[near], apart[near]
        best = np.lexsort((ids[rows], apart))[:k]
        found.append((np.full(len(best), query_id), ids[rows[best]], apart[best]))
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else None


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct (id, vector) rows without nulls, zero vectors and non-finite components."""
    rows = df.select(column(id_column).cast("long").alias("id"), column(vector_column).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~bad & F.exists("vector", lambda x: x != 0)).distinct()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", sample: int = 5000, recall: float = 0.98) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest rows of each query by Euclidean distance.

    The codes are fitted on at most about ``sample`` vectors; every row is indexed.  A query
    does not find rows of its own id; ties go to the smaller id; with fewer than k other rows
    all are found.  Null, zero and non-finite vectors, and those of another length than most,
    take no part.  Exact repeats count once; a query id with several vectors uses the smallest."""
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = usable_vectors(vectors, id_column, vector_column)
    some = bounded_sample(rows, ["id"], sample).toPandas()
    if some.empty:
        return spark.createDataFrame([], schema)
    length = int(some["vector"].map(len).mode()[0])
    codes = fit_codes(np.stack([v for v in some["vector"] if len(v) == length]), k, recall)
    rows = rows.where(F.size("vector") == length)
    asked = usable_vectors(queries, id_column, vector_column).where(F.size("vector") == length).groupBy("id").agg(F.min("vector").alias("vector")).persist()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def searched(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((part["id"].to_numpy(np.int64), np.stack(part["vector"]) if len(part) else np.zeros((0, length)), codes))

        def run(batches):
            query_ids, points, fitted = shared.value
            waiting, held = [], 0

            def answer():
                ids = np.concatenate([np.asarray(b.column(0)) for b in waiting])
                flat = np.concatenate([np.asarray(b.column(1).flatten()) for b in waiting]).reshape(-1, length)
                found = _search(ids, flat, query_ids, points, fitted, k)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

            for batch in batches:
                waiting.append(batch)
                held += batch.num_rows
                if held >= INDEX_ROWS:
                    yield from answer()
                    waiting, held = [], 0
            if held:
                yield from answer()

        return rows.mapInArrow(run, "query_id long, vec_id long, score double")

    found = searched(0)
    for block in range(1, blocks):
        found = found.unionByName(searched(block))
    # Each index gives k rows for a query at most; the best of them are kept as they arrive.
    best = found.groupBy("query_id").agg(F.array_sort(F.collect_set(F.struct("score", "vec_id"))).alias("near"))
    near = best.select("query_id", F.posexplode(F.slice("near", 1, k)).alias("at", "hit"))
    return near.select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))
