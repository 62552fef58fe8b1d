"""Finds and removes passages of benchmark items in training documents.

The items' windows of consecutive normalised words form a hash set that every task gets; each
document's windows are looked up in it, and hits are compared word by word before they count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.text_columns import column, named_again, numbered, text_bytes, with_text_results
from ratebook.llm.word_hashes import LOWER, span_hashes, window_hashes, word_spans

# ASCII letters and digits and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
WINDOW_WORDS = 10
# Item windows that tasks hold at a time; more of them are looked up in several passes.
MOST_WINDOWS = 1_000_000

RUNS = "array<struct<first_word:int,last_word:int,begin:int,end:int>>"


def _words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    return data, offsets, *word_spans(data, offsets, WORD_BYTES)


def item_windows(items: DataFrame, item_id: str = "item_id", text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of all items: ``words`` (joined by a space), ``n`` and ``items``.

    An item of fewer words than ``window`` is one window; one without words has none."""

    def run_task():
        def run(texts: pa.Array) -> list[pa.Array]:
            data, _, starts, ends, first = _words(texts)
            raw = data.tobytes()
            found = []
            for a, b in zip(first, first[1:]):
                words = [raw[s:e].decode(errors="replace") for s, e in zip(starts[a:b], ends[a:b])]
                size = min(window, len(words))
                found.append(sorted({" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}) if words else [])
            return [pa.array(found, pa.list_(pa.string()))]

        return run

    windows = with_text_results(items.select(column(item_id).cast("string").alias("item"), column(text_column).alias("text")), "text", "windows array<string>", run_task, keep_text=False)
    return windows.select("item", F.explode("windows").alias("words")).groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))


class _Windows:
    """Item windows, found by hash and then compared."""

    def __init__(self, words: list[str], items: list[list[str]]):
        self.items = {w.encode(): i for w, i in zip(words, items, strict=True)}
        by_size: dict[int, list[bytes]] = {}
        for w in self.items:
            by_size.setdefault(w.count(b" ") + 1, []).append(w)
        self.hashes = {}
        for size, known in by_size.items():
            data = np.frombuffer(b" ".join(known), np.uint8)
            starts, ends, _ = word_spans(data, np.array([0, len(data)]), WORD_BYTES)
            self.hashes[size] = np.sort(window_hashes(span_hashes(data, starts, ends), size)[::size])

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets, starts, ends, first = _words(texts)
        words = span_hashes(data, starts, ends)
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        hit = np.zeros(len(words) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for size, known in self.hashes.items():
            hashes = window_hashes(words, size)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in np.flatnonzero((known[at] == hashes) & (text_of[: len(hashes)] == text_of[size - 1 :])):
                of = self.items.get(b" ".join(data[starts[j] : ends[j]].tobytes() for j in range(i, i + size)))
                if of is not None:
                    hit[i] += 1
                    hit[i + size] -= 1
                    items[text_of[i]].update(of)
        covered = np.cumsum(hit)[:-1] > 0
        runs: list[list[tuple]] = [[] for _ in range(len(texts))]
        if covered.any():
            new_text = np.zeros(len(words), bool)
            new_text[first[:-1][first[:-1] < len(words)]] = True
            begins = np.flatnonzero(covered & (np.r_[True, ~covered[:-1]] | new_text))
            stops = np.flatnonzero(covered & (np.r_[~covered[1:], True] | np.r_[new_text[1:], True]))
            for a, b in zip(begins, stops):
                t = text_of[a]
                place = [int(np.count_nonzero((data[offsets[t] : x] & 0xC0) != 0x80)) for x in (starts[a], ends[b])]
                runs[t].append((int(a - first[t]), int(b - first[t]), *place))
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "begin", "end")]))
        fields = ("first_word", "last_word", "begin", "end")
        return [
            pa.array(np.diff(first)),
            pa.array([[dict(zip(fields, r, strict=True)) for r in x] for x in runs], kind),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        ]


def _merged(runs: Column) -> Column:
    """Runs of hit words from several passes as runs that neither overlap nor touch."""
    empty = F.expr(f"cast(array() as {RUNS})")

    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (last["last_word"] + 1 >= run["first_word"])
        wider = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["last_word"], run["last_word"]).alias("last_word"),
            last["begin"].alias("begin"),
            F.greatest(last["end"], run["end"]).alias("end"),
        )
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), empty, add)


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    most_windows: int = MOST_WINDOWS,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``n_words``, ``leak_runs`` and ``leak_items``.

    A run is a maximal stretch of words inside windows that an item also has, with its place
    in words and in characters.  Null texts have no words.  Repeated items count once, items
    without an id cover words but are not listed.  Existing columns of the names are replaced."""
    windows = item_windows(items, item_id, item_text, window).persist()
    passes = max(1, -(-windows.count() // most_windows))
    found = docs
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i).toArrow()
        table = docs.sparkSession.sparkContext.broadcast((part["words"].to_pylist(), part["items"].to_pylist()))
        found = with_text_results(found, text_column, f"n_words long, leak_runs_{i} {RUNS}, leak_items_{i} array<string>", lambda table=table: _Windows(*table.value).scan, keep_text or i + 1 < passes)
    windows.unpersist()
    runs, names = [F.col(f"leak_runs_{i}") for i in range(passes)], [F.col(f"leak_items_{i}") for i in range(passes)]
    out = found.withColumns(
        {
            "leak_runs": runs[0] if passes == 1 else _merged(F.flatten(F.array(*runs))),
            "leak_items": names[0] if passes == 1 else F.array_sort(F.array_distinct(F.flatten(F.array(*names)))),
        }
    )
    return out.drop(*[f"leak_{x}_{i}" for i in range(passes) for x in ("runs", "items")])


def hit_words(runs: Column) -> Column:
    """How many words lie in runs."""
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["last_word"] - r["first_word"] + 1)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, remove: str = "spans", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the benchmark's passages: ``remove`` is "spans" or "documents".

    The columns stay as they are, and a text without a passage does too."""
    name = f"c{docs.columns.index(text_column)}"
    found = find_benchmark_passages(numbered(docs), items, name, **options)
    runs = F.col("leak_runs")
    if remove == "documents":
        found = found.where(F.size(runs) == 0)
    elif remove == "spans":
        text = F.col(name)

        def between(i: Column) -> Column:
            begin = F.when(i > 0, F.get(runs, i - 1)["end"]).otherwise(0)
            end = F.when(i < F.size(runs), F.get(runs, i)["begin"]).otherwise(F.length(text))
            return text.substr(begin + 1, end - begin)

        rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size(runs)), between), "")
        found = found.withColumn(name, F.when(F.size(runs) > 0, rest).otherwise(text))
    else:
        raise ValueError("remove must be 'spans' or 'documents'")
    return named_again(found, docs)
