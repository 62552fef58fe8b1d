"""Links documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

Exact and without comparing all pairs:

1. Each set is cut by hash range into so many parts that two similar sets must have one part
   in common.  Sets that share a part meet in a group; parts with the same sets are one group.
2. A set is also a point: how many of its shingles fall into each hash group.  The sum
   of the coordinate minima of two points bounds the overlap of their sets.  An R-tree over a
   group's points finds the pairs whose bound is high enough, and a spanning forest of them
   is enough to see which sets could be connected at all.
3. The shingles of such sets are brought together once.  Similar sets have one of their rarest
   shingles in common, which parts sets that only share a passage.  Among the rest the R-tree
   again proposes pairs, and counting their common shingles decides.  Pairs already connected
   are not looked at."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.components import connected_components
from ratebook.llm.shingles import set_hashes, shingle_sets
from ratebook.llm.storage import rows_with_keys, stored
from ratebook.llm.text_columns import column, give_back_memory, named_again, numbered, text_bytes, with_text_results
from ratebook.llm.word_hashes import mixed

GROUPS = 64
# Long sets have more groups, so that about this many shingles fall into each: with many more, the
# bound of any two long sets would be high, and ever more of them would be connected.
SHINGLES_A_GROUP = 8
MOST_GROUPS = 4096
# The same where shingles are at hand: the finer the groups, the closer the bound.
FINE_GROUPS = 512
# Sizes within a factor of STEP share a way of cutting.
STEP = 1.5
# Parts beyond those that similar sets may differ in: this many, and one for every SPARE_SHARE.
SPARE_PARTS = 4
SPARE_SHARE = 32
LEAF = 16
# Counts that are compared at once, unless a single group has more.
MOST_COUNTS = 1 << 20
# Sets of one cluster that are compared in one task, and shingles of all of them together; larger
# clusters are compared tile by tile.
TILE_SETS = 8192
TILE_SHINGLES = 6_000_000


def least_overlap(a, b, percent: int):
    """The smallest overlap of sets of these sizes with 100 * overlap >= percent * union."""
    return -(-(percent * (a + b)) // (100 + percent))


def part_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts; any two different sets similar enough share one of them."""
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    level = int(math.log(n) / math.log(STEP) + 1e-9)
    found = []
    for at in (level, level + 1):
        largest = math.ceil(STEP ** (at + 1))
        if at > level and n * 100 < STEP ** (level + 1) * percent:
            continue
        # The most shingles that only one of two similar sets has, whether their sizes are equal or not.
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if differ < 1:
            continue
        parts = differ + SPARE_PARTS + differ // SPARE_SHARE
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        salt = np.uint64(at) * np.uint64(1_000_003)
        found.append(mixed(np.add.reduceat(mixed(shingles), first) + mixed(part[first] + salt)))
        # A similar set leaves one of more parts than these unchanged.  Only a set without as many that
        # hold anything needs its empty parts too, which unlike texts share.
        if len(first) <= min(differ, n * (100 - percent) // percent):
            found.append(mixed(mixed(np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first]) + salt)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def group_counts(shingles: np.ndarray, at: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """How many shingles of each set fall into each hash group."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    return np.bincount(owner * groups + (shingles % np.uint64(groups)).astype(np.int64), minlength=(len(at) - 1) * groups).reshape(-1, groups).astype(np.int32)


def own_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of one set fall into each hash group; the groups' number is a power of two."""
    groups = min(MOST_GROUPS, max(GROUPS, 1 << (len(shingles) // SHINGLES_A_GROUP).bit_length()))
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.int32)


def folded(counts: list[np.ndarray], groups: int) -> np.ndarray:
    """Counts of several sets as rows of equally many groups, no more than any of them has."""
    return np.stack([c.reshape(-1, groups).sum(0, dtype=np.int32) if len(c) > groups else c for c in counts])


class CountTree:
    """An R-tree over count vectors, packed by splitting at the median of the widest coordinate.

    Only the upper corners of its boxes matter: their coordinate minima with a point bound
    the overlap with anything inside."""

    def __init__(self, points: np.ndarray):
        self.order = self._packed(points, np.arange(len(points)))
        self.points = points[self.order]
        self.levels = [self.points]
        while len(self.levels[-1]) > LEAF:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), LEAF), axis=0))

    def _packed(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if len(rows) <= LEAF:
            return rows
        axis = np.argmax(np.ptp(points[rows], axis=0))
        half = -(-len(rows) // (2 * LEAF)) * LEAF
        split = rows[np.argpartition(points[rows, axis], min(half, len(rows) - 1))]
        return np.concatenate([self._packed(points, split[:half]), self._packed(points, split[half:])])

    def search(self, point: np.ndarray, least: int) -> np.ndarray:
        """The rows whose overlap with ``point`` may reach ``least``."""
        rows = np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            rows = rows[np.minimum(self.levels[level][rows], point).sum(1) >= least]
            if level:
                rows = (rows[:, None] * LEAF + np.arange(LEAF)).ravel()
                rows = rows[rows < len(self.levels[level - 1])]
        return self.order[rows]


def spanning_links(points: np.ndarray, percent: int, overlap=None, other: np.ndarray | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of rows that are similar enough.

    Without ``overlap`` the bound decides, else ``overlap(i, j)``.  ``other`` marks two sides
    of which only pairs across are wanted."""
    sizes, links, alone = points.sum(1), [], np.ones(len(points), bool)
    rest, tree = np.arange(len(points)), CountTree(points)
    for first in range(len(points)):
        reached = [first] if alone[first] else []
        alone[first] = False
        while reached:
            i = reached.pop()
            # The least overlap with the smallest partner that is possible at all.
            rows = rest[tree.search(points[i], int(-(-percent * sizes[i] // 100)))]
            rows = rows[alone[rows]]
            if other is not None:
                rows = rows[other[rows] != other[i]]
            rows = rows[np.minimum(points[rows], points[i]).sum(1) >= least_overlap(sizes[rows], sizes[i], percent)]
            if overlap is not None:
                rows = np.array([j for j in rows if overlap(i, j) >= least_overlap(sizes[i], sizes[j], percent)], np.int64)
            alone[rows] = False
            reached += rows.tolist()
            links += [(i, j) for j in rows.tolist()]
            if 2 * np.count_nonzero(alone) < len(rest) > LEAF:  # most are connected: search the others only
                rest = np.flatnonzero(alone)
                tree = CountTree(points[rest])
    return links


def rare_groups(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """The rows of ``sets`` in groups that no pair of similar sets is divided by.

    With all shingles in one order, the first that two similar sets share is among the first
    n - least overlap + 1 of each.  The order is rarest first, so a passage that many sets
    contain connects none of them."""
    seen = np.zeros(1 << sum(map(len, sets)).bit_length(), np.uint32)
    mask = np.uint64(len(seen) - 1)
    for own in sets:
        np.add.at(seen, (own & mask).astype(np.int64), 1)
    rows, rare = [], []
    for row, own in enumerate(sets):
        count = seen[(own & mask).astype(np.int64)]
        first = len(own) + percent * len(own) // -100 + 1
        if np.count_nonzero(count == 1) < first:
            some = np.lexsort((own, count))[:first]
            some = own[some[count[some] > 1]]
            rows.append(np.full(len(some), row))
            rare.append(some)
    if not rows:
        return []
    rows, rare = np.concatenate(rows), np.concatenate(rare)
    order = np.argsort(rare, kind="stable")
    rows, starts = rows[order], _bounds(rare[order])
    label = np.arange(len(sets))
    while True:
        least = np.repeat(np.minimum.reduceat(label[rows], starts[:-1]), np.diff(starts))
        new = label.copy()
        np.minimum.at(new, label[rows], least)
        np.minimum.at(new, rows, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    order = np.argsort(label, kind="stable")
    return [g for g in np.split(order, _bounds(label[order])[1:-1]) if len(g) > 1]


def _whole_groups(batches, key) -> Iterator[pa.Table]:
    """The sorted rows of a task in tables that hold whole groups."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = key(table)
        last = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
        if waiting and (last or key(waiting[-1])[-1] != keys[0]):
            if key(waiting[-1])[-1] == keys[0]:
                first = int(np.flatnonzero(np.r_[keys[1:] != keys[:-1], True])[0]) + 1
                yield pa.concat_tables([*waiting, table.slice(0, first)]).combine_chunks()
                table, last = table.slice(first), last - first
            else:
                yield pa.concat_tables(waiting).combine_chunks()
            waiting = []
        if last > 0:
            yield table.slice(0, last).combine_chunks()
            table = table.slice(last)
        if table.num_rows:
            waiting.append(table)
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def _values(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _rows_of(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    """The arrays packed in a binary column, as views of it."""
    data, at = text_bytes(table[name].combine_chunks())
    values, at = data.view(kind), at // np.dtype(kind).itemsize
    return [values[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])


def _shared_parts(batches):
    """Of sorted (part, set_id) rows, the groups of sets that have a part in common.

    A group is named by its sets, so that the many parts two near copies share give one group."""
    for table in _whole_groups(batches, lambda t: _values(t, "part")):
        part, set_id = _values(table, "part"), _values(table, "set_id")
        new = np.r_[True, (part[1:] != part[:-1]) | (set_id[1:] != set_id[:-1])]
        part, set_id = part[new], set_id[new]
        same = part[1:] == part[:-1]
        keep = np.r_[same, False] | np.r_[False, same]
        part, set_id = part[keep], set_id[keep]
        if not len(part):
            continue
        bounds = _bounds(part)
        names = mixed(np.add.reduceat(mixed(set_id.view(np.uint64)), bounds[:-1]) + np.diff(bounds).astype(np.uint64))
        _, first = np.unique(names, return_index=True)
        wanted = np.zeros(len(names), bool)
        wanted[first] = True
        wanted = np.repeat(wanted, np.diff(bounds))
        group = np.repeat(names.view(np.int64), np.diff(bounds))
        yield pa.RecordBatch.from_arrays([pa.array(group[wanted]), pa.array(set_id[wanted])], names=["part", "set_id"])
    give_back_memory()


def _linked_rows(points: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of rows that connect all sets of a group whose bound is high enough."""
    sizes = points.sum(1)
    members = np.repeat(np.diff(bounds), np.diff(bounds))
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = [np.zeros((0, 2), np.int64)]
    for apart in range(1, LEAF):  # small groups, all at once
        i = np.flatnonzero((group[apart:] == group[:-apart]) & (members[apart:] <= LEAF))
        enough = np.minimum(points[i], points[i + apart]).sum(1) >= least_overlap(sizes[i], sizes[i + apart], percent)
        found.append(np.stack([i[enough], i[enough] + apart], 1))
    for g in np.flatnonzero(np.diff(bounds) > LEAF):
        found.append(np.array(spanning_links(points[bounds[g] : bounds[g + 1]], percent), np.int64).reshape(-1, 2) + bounds[g])
    return np.concatenate(found)


def _possible_links(percent: int):
    def run(batches):
        for table in _whole_groups(batches, lambda t: _values(t, "part")):
            set_id, counts, bounds = _values(table, "set_id"), _rows_of(table, "counts", np.int32), _bounds(_values(table, "part"))
            groups = np.minimum.reduceat(np.array([len(c) for c in counts]), bounds[:-1])
            for width in np.unique(groups):
                # Groups of this width, in pieces that take no more memory than short sets do.
                chosen = np.flatnonzero(groups == width)
                ends = np.cumsum(np.diff(bounds)[chosen])
                for some in np.split(chosen, np.flatnonzero(np.diff(ends * width // MOST_COUNTS)) + 1):
                    rows = np.concatenate([np.arange(bounds[g], bounds[g + 1]) for g in some])
                    own = np.concatenate([[0], np.cumsum(np.diff(bounds)[some])])
                    links = rows[_linked_rows(folded([counts[i] for i in rows], int(width)), own, percent)]
                    pairs = np.unique(set_id[links], axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
        give_back_memory()

    return run


def _links(percent: int):
    def run(batches):
        for table in _whole_groups(batches, lambda t: _values(t, "task")):
            bounds = _bounds(_values(table, "task"))
            for start, stop in zip(bounds, bounds[1:]):
                some = table.slice(start, stop - start)
                set_id, sets, tile = _values(some, "set_id"), _rows_of(some, "shingles", np.uint64), _values(some, "tile")
                for group in rare_groups(sets, percent):
                    own, side = [sets[i] for i in group], tile[group]
                    at = np.concatenate([[0], np.cumsum([len(s) for s in own])])
                    points = group_counts(np.concatenate(own), at, FINE_GROUPS if len(own) > LEAF else GROUPS)
                    links = spanning_links(points, percent, lambda i, j, own=own: len(np.intersect1d(own[i], own[j], assume_unique=True)), side if (tile != tile[0]).any() else None)
                    if links:
                        a, b = group[np.array(links)].T
                        yield pa.RecordBatch.from_arrays([pa.array(set_id[a]), pa.array(set_id[b])], names=["a", "b"])
            give_back_memory()

    return run


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_key`` for every row of ``docs``.

    Two documents are linked if 100 times the overlap of their sets of ``words``-word shingles
    is at least ``percent`` times their union.  The component is named by the smallest id that
    links lead to.  A text of fewer words is one shingle; null texts and texts without words
    are linked with nothing.  Repeated rows stay, other columns are left out."""

    def prepared():
        def run(texts: pa.Array) -> list[pa.Array]:
            shingles, at = shingle_sets(texts, words)
            parts = [part_hashes(shingles[a:b], percent).view(np.int64) for a, b in zip(at, at[1:])]
            points = [own_counts(shingles[a:b]) for a, b in zip(at, at[1:])]
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            return [
                pa.array(np.diff(at)),
                pa.array(set_hashes(shingles, at).view(np.int64)),
                pa.array([p.tobytes() for p in points], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))),
            ]

        return run

    texts = docs.select(column(id_column).alias("doc_id"), F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text"))
    rows = texts.withColumn("text_key", F.xxhash64("text"))
    sets = stored(with_text_results(rows, "text", "n_shingles long, set_id long, counts binary, parts array<long>", prepared, keep_text=False), "shingle-sets")

    parts = sets.select("set_id", F.explode("parts").alias("part"))
    shared = parts.repartition("part").sortWithinPartitions("part", "set_id").mapInArrow(_shared_parts, "part long, set_id long").distinct()
    points = sets.where("n_shingles > 0").select("set_id", "counts").groupBy("set_id").agg(F.first("counts").alias("counts"))
    met = shared.join(points, "set_id").select("part", "set_id", "counts").repartition("part").sortWithinPartitions("part")
    clusters = connected_components(met.mapInArrow(_possible_links(percent), "a long, b long"))

    texts_of = sets.groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.max("n_shingles").alias("size"))
    members = clusters.join(texts_of, clusters["node"] == texts_of["set_id"]).select("set_id", "root", "text_key", "size")
    tiles = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("size") / TILE_SHINGLES)).cast("int")
    sizes = members.groupBy("root").agg(tiles.alias("tiles"))
    tile = F.pmod(F.xxhash64("set_id"), F.col("tiles").cast("long")).cast("int")
    placed = stored(members.drop("size").join(sizes, "root").withColumn("tile", tile), "clusters")
    found = rows_with_keys(rows.select("text_key", "text"), "text_key", placed.select("text_key")).dropDuplicates(["text_key"]).join(placed, "text_key")

    def shingled(t: pa.Array) -> list[pa.Array]:
        shingles, at = shingle_sets(t, words)
        return [pa.array([shingles[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())]

    compared = with_text_results(found.select("set_id", "root", "tile", "tiles", "text"), "text", "shingles binary", lambda: shingled, keep_text=False)
    # A set goes to the task of every pair of tiles that its own tile is in.
    pair = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.xxhash64("root", F.least(t, F.col("tile")), F.greatest(t, F.col("tile"))))
    tasks = compared.select("set_id", "tile", "shingles", F.explode(pair).alias("task"))
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_links(percent), "a long, b long")
    roots = connected_components(links)

    named = sets.select("doc_id", "n_shingles", "set_id", "text_key").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    out = named.join(least, "root", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Documents linked with nothing stay, those without words among them; exact repeats of a
    row's id and text go.  Rows without an id stay unless they copy a row that has one."""
    groups = similar_documents(docs, id_column, text_column, words, percent)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key")).distinct()
    doc_id, text = (f"c{docs.columns.index(c)}" for c in (id_column, text_column))
    own_key = F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))
    # Plain keys, the same for joining and for dropping repeats, so that texts are shuffled once.
    keyed = numbered(docs).withColumns({"own_key": own_key, "own_row": F.xxhash64(F.isnull(doc_id), doc_id)})
    named = first.select(F.col("first_key").alias("own_key"), F.xxhash64(F.isnull("first_id"), "first_id").alias("own_row"))
    return named_again(keyed.join(named, ["own_key", "own_row"], "left_semi").dropDuplicates(["own_key", "own_row"]), docs)
