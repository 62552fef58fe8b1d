"""Removes long passages that occur more than once in a corpus, by suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else.

1. Every such string is assigned an anchor inside it, the least hash among its first short
   strings, so equal strings have equal anchors.  Strings with the same anchor lie next to
   each other in a stretch.  All strings of a stretch share its core.
2. Stretches whose core is unique hold nothing repeated; if a whole stretch repeats, so do all
   its strings.  One shuffle by the hash of the core settles these.
3. What is left, mostly the edges of repeated passages, meets by core and is suffix sorted.
   Equal strings are neighbours in the sorted order.  Cores count as one symbol there.
4. A core with very many different surroundings is sorted in blocks; a count of the
   hashes of the strings that each block has left decides across blocks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.storage import rows_with_keys, stored
from ratebook.llm.suffix_sort import suffix_array
from ratebook.llm.text_columns import SLICE_BYTES, column, row_slices, text_bytes, with_text_results
from ratebook.llm.word_hashes import mixed, prefix_sums

GRAM = 16
# The first short strings of a string that can be its anchor; a power of two.
REACH = 64
# Symbols that are sorted at a time.
BLOCK_SYMBOLS = 200_000
# Enough for places in one slice.
POSITION_BITS = 26

RUN = "struct<lo:int,hi:int>"


def stretches(texts: pa.Array, length: int, most: int = 2 * SLICE_BYTES) -> tuple[np.ndarray, ...]:
    """All strings of ``length`` bytes of the texts, by stretches that share an anchor: the text's
    index, first and last start and anchor within the text, hash of the core and of the whole.

    Beyond ``most`` bytes each text is read in slices that overlap, so that every string lies in
    one of them whole; a stretch ends where its slice does."""
    data, offsets = text_bytes(texts)
    if len(data) <= most + length:
        return _stretches(data, offsets, length)
    found = [_stretches(data[:0], offsets[:1], length)]
    for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        for at in range(0, max(end - begin - length + 1, 0), most):
            piece = data[begin + at : min(begin + at + most + length - 1, end)]
            text, lo, hi, anchor, core, whole = _stretches(piece, np.array([0, len(piece)]), length)
            found.append((text + i, lo + at, hi + at, anchor + at, core, whole))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    n = len(data)
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums, inverse = prefix_sums(data)

    def hashed(start: np.ndarray, size) -> np.ndarray:
        return mixed((sums[start + size] - sums[start]) * inverse[start])

    least = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: n + 1 - GRAM])
    least = (least >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(least), dtype=np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    start = np.flatnonzero(ends - np.arange(len(ends)) >= length)
    if not len(start):
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchor = (least[start] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)])
    lo, hi, anchor = start[new], start[np.r_[new[1:], len(start)] - 1], anchor[new]
    text = np.searchsorted(offsets, lo, "right") - 1
    core = hashed(anchor, length - REACH + 1)
    whole = mixed(hashed(lo, hi - lo + length) ^ mixed(anchor - lo))
    return text, lo - offsets[text], hi - offsets[text], anchor - offsets[text], core, whole


def _settled(batches) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by core and whole: those that repeat whole (``state`` 2), and one of each
    kind where a core has several kinds (``state`` 1 if it occurs once, 3 if it repeats)."""
    names = ["text_key", "lo", "hi", "anchor", "core", "whole"]
    waiting = None

    def decided(table: pa.Table, first: int, last: int):
        core, whole = table["core"].to_numpy(), table["whole"].to_numpy()
        same_core = np.r_[False, core[1:] == core[:-1], False]
        same = np.r_[False, (core[1:] == core[:-1]) & (whole[1:] == whole[:-1]), False]
        repeats = same[:-1] | same[1:]
        # At a change of kind within a core both neighbours stand for their kinds.
        stands = (same_core & ~same)[:-1] | (same_core & ~same)[1:]
        keep = repeats | stands
        keep[:first] = False
        keep[last:] = False
        out = table.filter(pa.array(keep)).append_column("state", pa.array((stands + 2 * repeats)[keep].astype(np.int32)))
        return out.drop_columns(["whole"]).combine_chunks().to_batches()

    first = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]).select(names)
        table = pa.concat_tables([waiting, table]) if waiting else table
        yield from decided(table, first, len(table) - 1)
        keep = min(2, len(table))  # the last row is undecided and needs the one before it
        waiting, first = table.slice(len(table) - keep), keep - 1
    if waiting:
        yield from decided(waiting, first, len(waiting))


def _repeated_starts(left: list[bytes], right: list[bytes], core: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of strings made of the end of a left side, a core and the start of a right side, REACH
    symbols in all: the stretch and start of each, whether it repeats, and whether it is the
    first of its kind in the sorted order."""
    _, core = np.unique(core, return_inverse=True)
    parts, n = [], len(left)
    for i in range(n):
        parts += [np.frombuffer(left[i], np.uint8), core[i : i + 1] + 256, np.frombuffer(right[i], np.uint8), np.array([256 + n + i])]
    text = np.concatenate(parts).astype(np.int64)
    sizes = np.array([len(a) + len(b) + 2 for a, b in zip(left, right, strict=True)])
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(text)
    stretch = np.repeat(np.arange(n), sizes)
    offset = np.arange(len(text)) - begins[stretch]
    starts = offset <= sizes[stretch] - 1 - REACH
    order = order[starts[order]]
    strings = np.lib.stride_tricks.sliding_window_view(text, REACH)
    same = np.zeros(len(order) + 1, bool)
    for i in range(0, len(order) - 1, 50_000):
        some = order[i : i + 50_001]
        same[i + 1 : i + len(some)] = (strings[some[1:]] == strings[some[:-1]]).all(1)
    return stretch[order], offset[order] + first[stretch[order]], same[:-1] | same[1:], ~same[:-1]


def _sorted_edges(batches) -> Iterator[pa.RecordBatch]:
    """Suffix sort stretches that arrive by core; the starts of strings that repeat, and where a core
    continues in another block also the hashes of the others, one of each kind."""
    names = ["text_key", "lo", "state", "core", "left", "right"]
    labels = ["text_key", "start", "repeats", "string"]

    def solved(table: pa.Table, split: np.ndarray) -> pa.RecordBatch:
        core, left, right = table["core"].to_numpy(), table["left"].to_pylist(), table["right"].to_pylist()
        stretch, start, repeats, first = _repeated_starts(left, right, core, table["lo"].to_numpy())
        state, keys = table["state"].to_numpy(), table["text_key"].to_numpy()
        repeats |= state[stretch] == 3
        wanted = repeats & (state[stretch] != 3)
        open_ = np.isin(core[stretch], split) & (first | ~repeats)
        strings = np.zeros(len(stretch), np.int64)
        for i in np.flatnonzero(open_):
            s, at = stretch[i], start[i] - table["lo"][int(stretch[i])].as_py()
            string = (left[s][at:], int(core[s]), right[s][: REACH - 1 - len(left[s]) + at])
            strings[i] = int.from_bytes(hashlib.blake2b(repr(string).encode(), digest_size=8).digest(), "little", signed=True)
        keep = wanted | open_
        columns = [keys[stretch], start.astype(np.int32), repeats, strings]
        return pa.RecordBatch.from_arrays([pa.array(c[keep], mask=~open_[keep] if c is strings else None) for c in columns], names=labels)

    waiting, symbols, split_core = [], 0, None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            table = pa.Table.from_batches([batch.slice(at, 500)]).select(names)
            waiting.append(table)
            symbols += sum(len(x) for c in ("left", "right") for x in table[c].to_pylist())
            if symbols >= BLOCK_SYMBOLS:
                whole = pa.concat_tables(waiting).combine_chunks()
                core = whole["core"].to_numpy()
                last = int(np.flatnonzero(np.r_[True, core[1:] != core[:-1]])[-1])
                if last:  # the last core may go on: it waits for the next block
                    yield solved(whole.slice(0, last), np.array([split_core] if split_core is not None else [], np.int64))
                    waiting, split_core = [whole.slice(last)], None
                    symbols = sum(len(x) for c in ("left", "right") for x in waiting[0][c].to_pylist())
                elif symbols >= 2 * BLOCK_SYMBOLS:  # one core fills the block
                    split_core = core[0]
                    yield solved(whole, np.array([split_core]))
                    waiting, symbols = [], 0
    if waiting:
        yield solved(pa.concat_tables(waiting).combine_chunks(), np.array([split_core] if split_core is not None else [], np.int64))


def find_repeated_text(docs: DataFrame, text_column: str = "text", length: int = 400) -> DataFrame:
    """``text_key, runs`` for texts with repeated strings: where strings of ``length`` bytes start that
    also start elsewhere in the corpus, in the same text or another.  ``text_key`` is the
    text's ``xxhash64``."""
    if length < 2 * REACH:
        raise ValueError(f"length must be at least {2 * REACH}")
    texts = docs.select(F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text")).where(F.octet_length("text") >= length).withColumn("text_key", F.xxhash64("text"))

    def stretched(t: pa.Array) -> list[pa.Array]:
        text, lo, hi, anchor, core, whole = stretches(t, length)
        ends = pa.array(np.searchsorted(text, np.arange(len(t) + 1)).astype(np.int32))
        fields = [lo.astype(np.int32), hi.astype(np.int32), anchor.astype(np.int32), core.view(np.int64), whole.view(np.int64)]
        return [pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(f) for f in fields], ["lo", "hi", "anchor", "core", "whole"]))]

    found = with_text_results(texts, "text", "s array<struct<lo:int,hi:int,anchor:int,core:long,whole:long>>", lambda: stretched, keep_text=False)
    rows = found.select("text_key", F.inline("s"))
    kinds = rows.repartition("core").sortWithinPartitions("core", "whole").mapInArrow(_settled, "text_key long, lo int, hi int, anchor int, core long, state int")
    kinds = stored(kinds.distinct(), "stretches")

    edges = kinds.where("state in (1, 3)")
    some = rows_with_keys(texts, "text_key", edges.select("text_key")).dropDuplicates(["text_key"])
    spans = edges.groupBy("text_key").agg(F.collect_list(F.struct("lo", "hi", "anchor", "core", "state")).alias("spans"))
    placed = some.join(spans, "text_key").select("text_key", F.encode("text", "UTF-8").alias("text"), F.explode("spans").alias("s"))
    sides = placed.select(
        "text_key", "s.lo", "s.state", "s.core",
        F.substring("text", F.col("s.lo") + 1, F.col("s.anchor") - F.col("s.lo")).alias("left"),
        F.substring("text", F.col("s.anchor") + length - REACH + 2, F.col("s.hi") - F.col("s.anchor") + REACH - 1).alias("right"),
    )
    solved = stored(sides.repartition("core").sortWithinPartitions("core").mapInArrow(_sorted_edges, "text_key long, start int, repeats boolean, string long"), "edges")
    again = solved.where("string is not null").groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    across = solved.where("string is not null and not repeats").join(again, "string").select("text_key", "start")
    starts = solved.where("repeats").select("text_key", "start").union(across)
    runs = kinds.where("state in (2, 3)").select("text_key", "lo", "hi").union(starts.select("text_key", "start", "start"))
    return runs.groupBy("text_key").agg(F.collect_set(F.struct("lo", "hi")).alias("runs"))


def without_repeated_text(docs: DataFrame, text_column: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with ``kept`` (the bytes outside repeated strings), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed stretches).

    Null texts count as empty; texts shorter than ``length`` bytes stay whole.  All
    occurrences go, so two equal long texts are both left empty.  Other columns and repeated
    rows stay; existing columns of the names are replaced."""
    new = {"kept", "n_bytes", "n_removed", "n_spans"}
    keep = [c for c in docs.columns if c.lower() not in new]
    inner = docs.select(*[column(c).alias(f"c{i}") for i, c in enumerate(keep)], F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text"))
    inner = inner.withColumn("text_key", F.xxhash64("text"))
    joined = inner.join(find_repeated_text(docs, text_column, length), "text_key", "left").drop("text_key")
    kinds = [f for f in joined.schema if f.name.startswith("c")]
    names = [f.name for f in kinds] + ["kept", "n_bytes", "n_removed", "n_spans"]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        runs = batch.column("runs")
        at = np.asarray(runs.offsets).astype(np.int64)
        text = np.repeat(np.arange(len(runs)), np.diff(at))
        lo, hi = (np.asarray(runs.values.field(f))[at[0] : at[-1]].astype(np.int64) + offsets[text] for f in ("lo", "hi"))
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, lo, 1)
        np.add.at(change, hi + length, -1)
        gone = np.cumsum(change, dtype=np.int32)[: len(data)] > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        edge = offsets[:-1][np.diff(offsets) > 0]
        first[edge] = gone[edge]
        removed, spans = (np.searchsorted(np.flatnonzero(x), offsets) for x in (gone, first))
        ends = (offsets - removed).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
        columns = [batch.column(f.name) for f in kinds]
        return pa.RecordBatch.from_arrays([*columns, kept, *(pa.array(np.diff(x)) for x in (offsets, removed, spans))], names=names)

    def run(batches):
        for batch in batches:
            for start, stop in row_slices(batch.column("text")):
                yield cut(batch.slice(start, stop - start))

    schema = type(joined.schema)([*kinds]).add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(run, schema).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)], *names[len(kinds) :])


def as_text(kept: Column) -> Column:
    """Remaining bytes as text; what is left of a character cut at the edge of a removed string
    goes, and so do replacement characters (U+FFFD)."""
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("\ufffd"), F.lit(""))
