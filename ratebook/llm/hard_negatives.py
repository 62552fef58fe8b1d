"""Mines hard negatives: rows of another label that an anchor finds nearly as close as its own.

Vectors are cut into segments, and only each segment's mean and deviation are looked at first.  For
two segments of n components, n times the product of the means, plus or minus n times the product
of the deviations, bounds their inner product.  Pairs whose bounds rule them out are dropped; for
the rest the segments are halved, and halved again, before what is left is scored exactly.

Anchors meet all rows in tiles: a tile holds some anchors and some rows, so no task gets more than a
fixed number of either, however many there are."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.storage import stored
from ratebook.llm.text_columns import column

# Rows and anchors of one tile, about.
TILE_ROWS = 20_000
TILE_ANCHORS = 20_000
FIRST_SEGMENTS = 4


class Summaries:
    """Means and deviations of vectors' segments, level by level, down to segments of two."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels: list[np.ndarray] = []
        segments = FIRST_SEGMENTS
        while 2 * segments <= vectors.shape[1]:
            self.levels.append(self._level(segments))
            segments *= 2

    def _level(self, segments: int) -> np.ndarray:
        """Means, then deviations, times the root of the segment's length: their products add up as they are."""
        begins = np.arange(segments) * self.vectors.shape[1] // segments
        sizes = np.diff(np.append(begins, self.vectors.shape[1]))
        means = np.add.reduceat(self.vectors, begins, axis=1) / sizes
        squares = np.add.reduceat(self.vectors.astype(np.float64) ** 2, begins, axis=1) / sizes
        deviations = np.sqrt(np.maximum(squares - means**2, 0))
        return np.concatenate([means, deviations], axis=1) * np.tile(np.sqrt(sizes), 2)

    def bounds(self, level: int, rows: np.ndarray, summary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each row can have with a vector of this summary."""
        own, half = self.levels[level][rows], len(summary) // 2
        middle, spread = own[:, :half] @ summary[:half], own[:, half:] @ summary[half:]
        slack = 1e-9 * (np.abs(middle) + spread) + 1e-6  # what rounding can add up to
        return middle - spread - slack, middle + spread + slack


def best_rows(table: Summaries, anchor: np.ndarray, levels: list[np.ndarray], rows: np.ndarray, k: int, windows: list[tuple[int, int, int]] | None = None) -> list[np.ndarray]:
    """The k rows with the highest scores, or those within each window, and their scores.

    A window (low, high, scale) wants scores with low <= scale * score <= high.  ``levels`` holds
    the anchor's own summaries."""
    wanted = windows or [None]
    for level, summary in enumerate(levels):
        if len(rows) <= k:
            break
        least, most = table.bounds(level, rows, summary)
        open_ = np.zeros(len(rows), bool)
        for window in wanted:
            possible, sure = np.ones(len(rows), bool), np.ones(len(rows), bool)
            if window:
                low, high, scale = window
                possible = (scale * most >= low) & (scale * least <= high)
                sure = (scale * least >= low) & (scale * most <= high)
            certain = least[sure]
            if len(certain) >= k:  # k rows are sure to score this much
                possible &= most >= np.partition(certain, len(certain) - k)[len(certain) - k]
            open_ |= possible
        rows = rows[open_]
    scores = table.vectors[rows] @ anchor
    found = []
    for window in wanted:
        some = slice(None) if not window else (window[2] * scores >= window[0]) & (window[2] * scores <= window[1])
        own, score = rows[some], scores[some]
        order = np.lexsort((own, -score))[:k]  # rows lie by ascending id
        found.append(np.stack([own[order], score[order]], 1))
    return found


def _tiled(rows: DataFrame, anchors: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``task`` makes of each tile of rows and anchors; all anchors meet all rows of their length."""
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    across = max(parallel, -(-rows.count() // TILE_ROWS))
    down = max(1, -(-anchors.count() // TILE_ANCHORS))

    def tiles(df: DataFrame, own: int, other: int, name: str, other_name: str) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(name)
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name)
        return df.select("*", F.size("vector").alias("length"), place, every)

    key = ["length", "across", "down"]
    left, right = tiles(anchors, down, across, "down", "across"), tiles(rows, across, down, "across", "down")
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(task, schema)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1)


def _by_label(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, Summaries]:
    rows = rows.sort_by("id")
    return rows["id"].to_numpy(), rows["label"].to_numpy(), Summaries(_matrix(rows))


def _positives_of(k: int):
    """The task that finds each anchor's closest rows of its own label."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        if len(anchors) and len(rows):
            ids, labels, table = _by_label(rows)
            places = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            asked = Summaries(_matrix(anchors))
            for i, (anchor, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
                own = places.get(label, np.zeros(0, np.int64))
                best = best_rows(table, asked.vectors[i], [s[i] for s in asked.levels], own[ids[own] != anchor], k)[0]
                found.append(np.column_stack([np.full(len(best), anchor), ids[best[:, 0]], best[:, 1]]))
        return pa.table(dict(zip(("anchor_id", "id", "score"), np.concatenate(found).T)))

    return run


def _negatives_of(k: int, low: int, high: int):
    """The task that finds, for each anchor and positive, the closest rows of other labels in its window."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 5), np.int64)]
        if len(anchors) and len(rows):
            ids, labels, table = _by_label(rows)
            asked = Summaries(_matrix(anchors))
            for i, (anchor, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))):
                windows = [(low * p["score"], high * p["score"], 100) for p in positives]
                best = best_rows(table, asked.vectors[i], [s[i] for s in asked.levels], np.flatnonzero(labels != label), k, windows)
                for p, rest in zip(positives, best):
                    same = np.tile([anchor, p["id"], p["score"]], (len(rest), 1)).astype(np.int64)
                    found.append(np.column_stack([same, ids[rest[:, 0]], rest[:, 1]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), np.concatenate(found).T)))

    return run


def whole_vectors(df: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id, label, vector`` with components scaled and rounded down to whole numbers, one row for each id.

    Rows without an id, label or vector, and those with an empty vector or a null or non-finite
    component, are left out.  Of several rows with one id the smallest counts."""
    rows = df.select(column(id_column).cast("long").alias("id"), column(label_column).cast("long").alias("label"), column(vector_column).cast("array<double>").alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    one = F.min(F.struct("label", "vector")).alias("row")
    return rows.dropna().where(good).select("id", "label", whole.alias("vector")).groupBy("id").agg(one).select("id", "row.label", "row.vector")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose ``id`` meets the condition ``is_anchor``.  Each has its closest other
    rows of its label as positives.  For each of these, the closest rows of other labels are its
    negatives, as long as they score from ``low`` to ``high`` percent of what the positive does:
    anything closer may be a positive with a wrong label.  Scores are inner products; ties go to
    smaller ids.  Vectors are only compared with others of their length."""
    rows = stored(whole_vectors(vectors, id_column, label_column, vector_column, scale), "vectors")
    anchors = rows.where(is_anchor)
    near = _tiled(rows, anchors, _positives_of(positives), "anchor_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    # A handful of positives for each anchor.
    known = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stored(anchors.join(known, anchors["id"] == known["anchor_id"]).drop("anchor_id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _tiled(rows, asked, _negatives_of(negatives, low, high), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
