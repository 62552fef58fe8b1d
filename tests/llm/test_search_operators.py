"""Personal data, ranked word search and hard negatives on made-up rows, against brute force."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratebook.llm import hard_negatives, lexical_search, personal_data, piece_encoding

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    """The plain kinds, from a search with each pattern over the whole text."""
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_anchors_find_what_patterns_find():
    # Made-up addresses and numbers, cut up and joined at random.
    rng, find = random.Random(6), personal_data.finder()
    parts = ["a@b.example", "@", ".", "..", "-", "+", "4", "12", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "é", "x_", "%", "@@c.d", "0" * 13, ")("]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        assert [s for s in find(text) if s[0] in PATTERNS] == by_patterns(text), text


def test_luhn_and_account_check_digits():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    assert personal_data.passes_mod_97("DE89370400440532013000") and not personal_data.passes_mod_97("DE89370400440532013001")


def test_logins_and_account_numbers_follow_their_cues():
    # Made-up accounts; the IBAN is the usual printed example.
    text = "See ftp://ann:pw1@host.example/x, IBAN: DE89 3704 0044 0532 0130 00 by noon. Account no. 123-456-78. The account of 2023."
    spans = [(k, text[a:b]) for k, a, b in personal_data.finder()(text) if k not in PATTERNS]
    assert spans == [("login", "ann:pw1@host.example"), ("iban", "DE89 3704 0044 0532 0130 00"), ("account", "123-456-78")]


def test_long_runs_are_read_once():
    find = personal_data.finder()
    for text in ("1" * 300_000, "a" * 300_000 + "@", "a@" * 150_000, "1.1." * 100_000, "+1 " * 100_000, "://a:" * 60_000):
        find(text)


def test_personal_data_is_masked_and_other_columns_stay(spark):
    rows = [(1, "mail a@b.example or +1 555 010 9999", "x"), (2, None, None), (2, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, PERSONAL string")
    clean = personal_data.without_personal_data(docs)
    assert clean.columns == docs.columns
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, [(1, "mail [email] or [phone]", "x"), (2, "", None), (2, "", None), (3, "", "y")]))
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


WORDS = [f"w{i}" for i in range(60)]


def search_rows(rng, n):
    rows = [(i, " ".join(WORDS[min(int(rng.expovariate(0.15)), 59)].upper() for _ in range(rng.randrange(1, 60)))) for i in range(n)]
    return rows + [(n + i, rows[3][1]) for i in range(30)] + [(n + 40, None), (n + 41, " .. "), (n + 42, "É1-w3")]


def ranked(docs, query, k):
    """All documents scored one by one."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, holding, scores = sum(n for _, _, n in counts), Counter(t for _, c, _ in counts for t in c), []
    for i, c, n in counts:
        m = 25 + 75 * n * len(counts) // total
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) for t in c}
        scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(query) if t in c), i))
    return [(place + 1, i, -s) for place, (s, i) in enumerate(sorted(scores)[:k]) if s]


@pytest.mark.parametrize("entries, query_bytes", [(2_000_000, 1 << 20), (500, 40)])
def test_search_matches_scoring_every_document(spark, monkeypatch, entries, query_bytes):
    monkeypatch.setattr(lexical_search, "PART_ENTRIES", entries)
    rng = random.Random(2)
    rows = search_rows(rng, 400)
    items = [(1, "w1 w2 w2 w40"), (2, "w3, É1"), (3, None), (4, "unknown"), (1, "w1 w2 w2 w40"), (None, "w50 w51"), (5, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id int, text string"), 10, query_bytes=query_bytes)
    want = [(item, *r) for item, text in set(items) for r in ranked(rows, text, 10)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert lexical_search.best_documents(docs.limit(0), spark.createDataFrame(items, "item_id int, text string")).count() == 0


def test_search_stops_before_the_end_of_long_lists():
    n = 50_000
    common, rare = np.arange(n), np.arange(0, n, 5000)
    term, doc = np.r_[np.zeros(n, int), np.ones(len(rare), int)], np.r_[common, rare]
    impact = np.r_[np.arange(n) % 997 + 1, np.full(len(rare), 10_000)]
    lists, looked = lexical_search.ImpactLists(term, doc, impact, 2), []

    class Ids:
        """Document ids that note how many are asked for."""

        def __getitem__(self, docs):
            looked.append(len(docs))
            return docs

    docs, scores = lists.best([(0, 1), (1, 1)], 5, Ids())
    want = sorted(((-(impact[d] + 10_000), d) for d in rare))[:5]
    assert list(zip(-scores, docs)) == want and sum(looked) < n / 10


def mined(rows, low=30, high=90):
    """Hard negatives from the scores of all pairs."""
    rows = sorted(rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points, found = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64), []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            rest = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]][:10]
            found += [(ids[a], ids[p], place + 1, ids[i], scores[p], scores[i]) for place, i in enumerate(rest)]
    return sorted(tuple(int(x) for x in r) for r in found)


@pytest.mark.parametrize("size, tile", [(64, 20_000), (3, 20_000), (24, 60)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, size, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", max(tile // 20, 1))
    rng = np.random.default_rng(size)
    points = rng.standard_normal((500, size)) + 2 * rng.standard_normal((8, size))[np.arange(500) % 8]
    points[100:140] = points[100]
    rows = [(i, p.tolist(), int(rng.integers(3)) if i % 3 else i % 8) for i, p in enumerate(points)]
    odd = [(900, None, 1), (920, [0.5] * size, None), (940, [float("nan")] * size, 1), (960, [None] * size, 1), (980, [], 1), (None, [0.5] * size, 1), (1000, [0.5] * (size + 1), 1), rows[7], rows[20]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, ID string").repartition(4)
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_segment_bounds_hold_and_tighten():
    rng = np.random.default_rng(1)
    points = rng.integers(-300, 300, (200, 48))
    table, anchor = hard_negatives.Summaries(points), hard_negatives.Summaries(points[:1])
    widths = []
    for level, summary in enumerate(anchor.levels):
        least, most = table.bounds(level, np.arange(200), summary[0])
        assert (least <= points @ points[0]).all() and (points @ points[0] <= most).all()
        widths.append((most - least).mean())
    assert len(widths) == 3 and widths == sorted(widths, reverse=True)


def test_pieces_with_wide_spaces_encode_as_in_place():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain, rng = piece_encoding.PieceEncoder(path), piece_encoding.load_tokenizer(path), random.Random(3)
    for _ in range(100):
        texts = ["".join(rng.choices(["\u00a0", "\u2003", "\u3000", "\x85", "a", "word", " ", "\n", ".", "é"], k=rng.randrange(9))) for _ in range(20)]
        ids, at = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
