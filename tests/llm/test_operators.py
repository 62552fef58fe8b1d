"""The text-preparation operators on small made-up rows, against brute force, exact round trips
and known answers.  Odd rows: null ids and texts, empty, repeated and very long texts."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratebook.llm import chat_format, decontamination, hamming_search, html_text, overlap_join, quality, queries, repeated_text, sampling, suffix_sort, token_files, toxicity, tree_encoding
from ratebook.llm.piece_encoding import load_tokenizer

WORDS = "the and of a to river stone light window garden winter paper silver morning letter quiet".split()
SCHEMA = "doc_id long, text string, N_WORDS string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = prose(rng, 120)
    near = [" ".join(w if rng.random() > 0.02 else "changed" for w in base.split()) for _ in range(25)]
    texts = [None, "", "  ", "One", "one ", "é É 中文 x", base, base, *near, prose(rng, 60) + " " + base[:450], base * 30]
    texts += [prose(rng, rng.randrange(1, 80)) for _ in range(30)]
    made = [(i, t, "clash") for i, t in enumerate(texts)]
    return [*made, made[6], made[6], (None, base, None), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def same(got, want):
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("tile", [8192, 7])
def test_near_copies_match_all_pairs(docs, rows, monkeypatch, tile):
    monkeypatch.setattr(overlap_join, "TILE_SETS", tile)

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, root = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    want = [(r[0], len(s), least[root[i]] if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets))]
    same([tuple(r) for r in overlap_join.similar_documents(docs, words=4, percent=85).drop("text_key").collect()], want)


@pytest.mark.parametrize("percent", [80, 85])
def test_short_texts_meet_copies_with_a_word_more(spark, percent):
    rows, want = [], []
    for n in range(4, 21):
        words = [f"w{n}x{i}" for i in range(n + 1)]
        rows += [(2 * n, " ".join(words[:n])), (2 * n + 1, " ".join(words))]
        # All n - 3 shingles of the shorter text are among the n - 2 of the longer.
        want += [(2 * n, 2 * n), (2 * n + 1, 2 * n + (100 * (n - 3) < percent * (n - 2)))]
    found = overlap_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=percent)
    same([(r.doc_id, r.component_id) for r in found.collect()], want)


def test_long_sets_that_share_half_are_not_compared():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 2**64, 1500, np.uint64)
    sets = [np.concatenate([passage, rng.integers(0, 2**64, 1500, np.uint64)]) for _ in range(30)]
    sets.append(np.concatenate([sets[0][:2900], rng.integers(0, 2**64, 50, np.uint64)]))
    counts = [overlap_join.own_counts(s) for s in sets]
    assert overlap_join.spanning_links(overlap_join.folded(counts, min(map(len, counts))), 80) == [(0, 30)]


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(2)
    for percent in (80, 85):
        for a in range(1, 60):
            for b in range(a, a * 100 // percent + 1):
                every = rng.integers(0, 2**64, a + b - int(overlap_join.least_overlap(a, b, percent)), np.uint64)
                parts = [overlap_join.part_hashes(np.sort(s), percent) for s in (every[:a], every[len(every) - b :])]
                assert len(every) == a == b or len(np.intersect1d(*parts)), (percent, a, b)


def test_long_sets_are_not_filed_under_what_they_lack():
    rng = np.random.default_rng(3)
    for percent in (80, 85):
        for size in (900, 1500, 2200, 4000):
            a, b = (overlap_join.part_hashes(np.sort(rng.integers(0, 2**64, size, np.uint64)), percent) for _ in range(2))
            assert len(np.intersect1d(a, b)) == 0
            every = rng.integers(0, 2**64, 2 * size - int(overlap_join.least_overlap(size, size, percent)), np.uint64)
            assert len(np.intersect1d(*(overlap_join.part_hashes(np.sort(s), percent) for s in (every[:size], every[-size:]))))


def test_repeated_text_matches_counting(docs, rows):
    length, counts = 150, collections.Counter()
    data = [(r[1] or "").encode() for r in rows]
    for d in data:
        counts.update(d[i : i + length] for i in range(len(d) - length + 1))
    want = []
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        want.append((r[0], bytearray(np.frombuffer(d, np.uint8)[~gone].tobytes()), int(gone.sum())))
    got = repeated_text.without_repeated_text(docs, length=length)
    same([(r.doc_id, bytearray(r.kept), r.n_removed) for r in got.collect()], want)


def test_sliced_texts_have_the_same_strings_and_cores():
    rng = random.Random(8)
    texts = pa.array(["".join(rng.choices("abcd", k=n)) for n in (0, 3000, 149, 150, 151, 700)])

    def by_start(most):
        text, lo, hi, anchor, core, _ = repeated_text.stretches(texts, 150, most)
        return {(t, s): (a, c) for t, first, last, a, c in zip(text, lo, hi, anchor, core) for s in range(first, last + 1)}

    whole = by_start(10_000)
    assert len(whole) == 2851 + 1 + 2 + 551
    assert all(by_start(most) == whole for most in (1, 97, 150, 640))


def test_passages_across_slices_of_a_very_long_text_go(spark):
    rng = random.Random(9)
    body = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=9_000_000))
    passage = "0" + body[:300_000] + "1"
    text = "2" + body[300_000:4_400_000] + "3" + passage + "4" + body[4_400_000:] + "5" + passage + "6"
    docs = spark.createDataFrame([(1, text), (2, "x"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_text.without_repeated_text(docs).collect()}
    assert (got[1].n_removed, got[1].n_spans, got[2].n_removed, got[3].n_bytes) == (2 * len(passage), 2, 0, 0)
    assert bytes(got[1].kept).decode() == text.replace(passage, "")


def test_remaining_bytes_with_a_cut_character_become_text(spark):
    kept = spark.createDataFrame([(bytearray("aé".encode()[:2] + b"b"),), (bytearray(b""),)], "kept binary")
    assert sorted(r[0] for r in kept.select(repeated_text.as_text(F.col("kept"))).collect()) == ["", "ab"]


def test_repeated_passages_are_missing_from_the_returned_text(spark, tmp_path):
    rng = random.Random(12)
    passage, clean = "0" + prose(rng, 80) + "1", prose(rng, 90) + " é\ufffd"
    # The blank before the passage stands in both texts, so it goes with it.
    texts = ["One: " + passage + " two", "Three; " + passage + ".", clean, "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert [got[i].text for i in range(5)] == ["One: two", "Three;.", clean, "", ""]
    assert all(got[i].kept_sha256 == hashlib.sha256(got[i].text.encode()).hexdigest() for i in range(5))


def test_suffix_array_matches_sorting():
    rng = random.Random(3)
    for n in [0, 1, 2, *range(3, 60)]:
        text = [rng.randrange(3) for _ in range(n)]
        assert suffix_sort.suffix_array(np.array(text, int)).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_benchmark_passages_match_scanning(spark, docs, rows):
    long_item = " ".join(rows[6][1].upper().split()[20:45])
    items = [(1, long_item), (2, "one"), (3, None), (4, "..."), (1, long_item), (None, "changed")]
    table = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    want = []
    for doc_id, text, _ in rows:
        words, hit, named = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    named.add(item_id)
        want.append((doc_id, len(words), len(hit), sorted(str(x) for x in named - {None})))
    for most in (1_000_000, 5):
        found = decontamination.find_benchmark_passages(docs, table, most_windows=most)
        got = found.select("doc_id", "n_words", decontamination.hit_words(F.col("leak_runs")), "leak_items").collect()
        same([tuple(r) for r in got], want)
    clean = decontamination.without_benchmark_passages(docs, table)
    assert clean.columns == docs.columns
    same([(r.doc_id, r.N_WORDS) for r in clean.collect()], [(r[0], r[2]) for r in rows])
    assert not decontamination.find_benchmark_passages(clean, table).where(F.array_contains("leak_items", "1")).count()


def test_tree_encoding_equals_encoding_at_once():
    rng = random.Random(1)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = load_tokenizer(tokenizer(name))
        for letters in ("ab", "theresandingon", "ABcd'slltreve.,!1234", "éèaç中文é", "<|>endoftx  \n"):
            for n in (0, 1, 90, 700):
                text = "".join(rng.choice(letters) for _ in range(n))
                assert tree_encoding.encode_tree(plain, text, 40) == plain.encode(text, add_special_tokens=False).ids


def test_round_trip_and_token_files(spark, docs, rows, tmp_path):
    plain = load_tokenizer(tokenizer("word_bpe_49k.json"))
    coded = tree_encoding.encode_and_decode(docs, tokenizer("word_bpe_49k.json")).collect()
    want = [(r[0], e := plain.encode(r[1] or "", add_special_tokens=False).ids, plain.decode(e, skip_special_tokens=False)) for r in rows]
    same([(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in coded], want)

    plain, path = load_tokenizer(tokenizer("byte_bpe_50k.json")), str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    files = token_files.token_positions(token_files.read_token_files(spark, path)).orderBy("start").collect()
    same([(r.doc_id, r.tokens) for r in files], [(r[0], [*plain.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows])
    assert [r.start for r in files] == np.cumsum([0, *(r.n_tokens for r in files[:-1])]).tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in files]
    assert ids == sorted(ids)


def test_conversations_read_back(spark):
    # Made-up turns, some with the template's own marks.
    marks = "<|im_end|>\n<|im_start|>assistant\nok <\\|x|> <\\\\|"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None), (1, 3, "assistant", "b"), (2, 0, "user", ""), (None, 0, "a\n%0A", "x"), (1, 3, "assistant", "b")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {1: [("user", marks), ("assistant", marks), ("user", ""), ("assistant", "b"), ("assistant", "b")], 2: [("user", "")], None: [("a\n%0A", "x")]}
    examples = chat_format.training_examples(formatted).orderBy("turn").collect()
    assert [e.target for e in examples][1:] == ["b", "b"] and examples[0].context.endswith("<|im_start|>assistant\n")
    assert examples[2].context.startswith(examples[1].context + "b<|im_end|>\n")


def test_trained_text_comes_from_the_masks(spark, monkeypatch):
    # Made-up turns, one of them with the template's marks.
    said = [(1, 0, "user", "Hi"), (1, 1, "assistant", "a<|im_end|>é"), (1, 2, "user", "So?"), (1, 3, "assistant", "Yes"), (2, 0, "user", "Hi"), (None, 0, "assistant", "No")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")

    def trained():
        return {r.conv_id: (r.n_turns, r.loss_chars, r.loss_sha256) for r in queries.conversation_digests(turns).collect()}

    want = {1: (4, "a<|im_end|>éYes"), 2: (1, ""), None: (1, "No")}
    assert trained() == {k: (n, len(t), hashlib.sha256(t.encode()).hexdigest()) for k, (n, t) in want.items()}
    right = chat_format.format_conversations
    late = F.transform("examples", lambda e: e.withField("context_chars", e["context_chars"] + 1))
    monkeypatch.setattr(chat_format, "format_conversations", lambda t: right(t).withColumn("examples", late))
    assert trained()[None][2] == hashlib.sha256(b"o<").hexdigest()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    # Made-up insults.
    texts = [(i, prose(rng, 30) + (" grubwit" if i % 5 == 0 else "") + " " + prose(rng, 10)) for i in range(800)]
    docs = spark.createDataFrame([*texts, (-1, None), (-2, "")], "doc_id long, text string")
    train = docs.where("doc_id between 0 and 599")
    model = toxicity.fit_toxicity(train.where("doc_id % 5 = 0"), train, 0.2)
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(600, 800)]) > 0.97
    assert scores[-1] < 0.5 and scores[-2] < 0.5
    nothing = toxicity.fit_toxicity(train.limit(0), train, 0.2)
    assert toxicity.with_toxicity(docs, nothing).where("toxicity >= 0.5").count() == 0


@pytest.mark.parametrize("letters, telling", [([chr(c) for c in range(0x4E00, 0x4F00)], "毒舌"), (list("abcdefghijklmnopqrstuvwxyz"), "nastyword")])
def test_toxicity_inside_text_without_spaces(letters, telling):
    # Made-up text: random characters, with a telling word far from the beginning.
    rng = random.Random(4)

    def texts(n, word):
        return pa.array(["".join(rng.choices(letters, k=90)) + word + "".join(rng.choices(letters, k=20)) for _ in range(n)])

    def buckets(some):
        text, bucket = toxicity.word_buckets(some)
        return np.split(bucket, np.searchsorted(text, np.arange(1, len(some))))

    toxic = buckets(texts(200, telling))
    model = toxicity.fit(toxic, toxic[:100] + buckets(texts(900, "")), 0.1)
    assert model.score(texts(50, telling)).min() > model.score(texts(50, "")).max()


def test_copies_enter_a_sample_in_proportion(spark):
    for copied in "abcdefgh":
        docs = spark.range(4000).selectExpr("id as doc_id", f"if(id % 2 = 0, '{copied}', concat('text ', id)) as text")
        texts = [r.text for r in sampling.sampled_texts(docs, "text", 1000).collect()]
        assert 800 < len(texts) < 1200 and 0.4 < texts.count(copied) / len(texts) < 0.6


def test_quality_keeps_prose_and_drops_noise(spark):
    rng = random.Random(4)
    noise = [lambda t: " | ".join(t.split()), lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "%%% "), lambda t: " ".join(f"{w} {w} {w} {w}" for w in t.split())]
    texts = [(i, noise[i // 6 % 4](prose(rng, 60)) if i % 6 == 0 else prose(rng, rng.randrange(1, 90)).capitalize()) for i in range(900)]
    docs = spark.createDataFrame([*texts, (-1, None), (-6, "")], "doc_id long, text string")
    kept = {r.doc_id for r in quality.good_documents(docs).collect()}
    assert np.mean([(i in kept) == (i % 6 != 0) for i, _ in texts]) > 0.97
    assert quality.good_documents(docs.limit(0)).count() == 0
    clash = docs.withColumn("quality_score", F.lit("own"))
    assert {r.quality_score for r in quality.good_documents(clash).collect()} == {"own"}


def test_one_of_each_group_keeps_columns(docs, rows):
    left = overlap_join.one_of_each_group(docs.withColumn("own_key", F.lit("own"))).collect()
    assert {r.own_key for r in left} == {"own"} and len(left) < len(rows)
    assert {(r.doc_id, r.N_WORDS) for r in left} <= {(r[0], r[2]) for r in rows}


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((600, 16)) + 3 * rng.standard_normal((6, 16))[np.arange(600) % 6]
    points[100:140] = points[100]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (5, points[5].tolist())]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = hamming_search.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    near, hits = collections.defaultdict(list), 0
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        near[r.query_id].append(r.vec_id)
    assert sorted(near) == list(range(0, 600, 50)) and all(len(n) == 10 for n in near.values())
    for q, got in near.items():
        apart = np.sqrt(((points - points[q]) ** 2).sum(1))
        apart[q] = np.inf
        hits += len(set(np.lexsort((np.arange(600), apart))[:10]) & set(got))
    assert hits >= 0.9 * 120
    assert near[100] == list(range(101, 111))
    assert hamming_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_main_text():
    line = "This is the story of a town that was built in the hills and of those who lived in it."
    page = f"<html><head><title>x</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>{line}</div><article><h1>A  town</h1><p>{line}<br>Yes &amp; no.<p>End.</article><div id=comments><p>{line}</div><footer>&copy;</footer>"
    assert html_text.main_text(page) == f"A town\n{line} Yes & no.\nEnd."
    assert html_text.main_text("") == "" and html_text.main_text("plain &lt;text") == "plain <text"
    assert html_text.main_text("<script>if (a<b) '</p>'</script><p>" + line) == line


def test_main_text_in_elements_with_names_of_what_stands_beside():
    line = "This is the story of a town that was built in the hills and of those who lived in it."
    story = "".join(f"<p>{line}</p>" for _ in range(8))
    lines = "\n".join([line] * 8)
    assert html_text.main_text(f"<body><form><h1>A town</h1>{story}</form><footer>{line}</footer>") == f"A town\n{lines}"
    assert html_text.main_text(f"<div class='content has-sidebar'><article>{story}</article><div class=sidebar><p>{line}</div></div>") == lines
    assert html_text.main_text(f"<div class=entry-header><h1>A town</h1></div><div>{story}</div>") == f"A town\n{lines}"
    assert lines in html_text.main_text(f"<div>{story}</div><article><a href=/>Next</a><p>A teaser.</article>")
    assert html_text.main_text(f"<p>{line} {line}</p><div class=has-sidebar><article><p>{line}</article></div>") == f"{line} {line}\n{line}"
    assert html_text.main_text(f"<head><title>x</title><body><p>{line}") == line
    assert html_text.main_text(f"<p>{line} <span class=ad>Buy</span><b>Yes</b>.") == f"{line} Yes."


def test_main_text_keeps_link_paragraphs_and_ordinary_names():
    line = "This is what we have been told by all of those who were at the old house that day."
    inner = ["<p>%s", "<p><a href=/x>The whole report of the commission</a>", "<div class=social-history><p>%s 2</div>", "<section id=search-for-gold><p>%s 3</section>",
             "<div class='form-of-government'><p>%s 4</div>", "<h2 id=menu>On the menu</h2>", "<p>%s 5"]
    page = "".join(inner).replace("%s", line)
    want = [line, "The whole report of the commission", f"{line} 2", f"{line} 3", f"{line} 4", "On the menu", f"{line} 5"]
    beside = f"<div class='comments-list'><p>{line}</div><ul><li><a href=/>Share</a><li><a href=/>Print</a></ul>"
    assert html_text.main_text(f"<nav><a href=/>Home</a></nav><article>{page}{beside}</article><footer>{line}</footer>").split("\n") == want


@pytest.mark.parametrize("piece", ["<a", "<a ", "<!", "<a \">\" ", "<a '", "</a", "<div>", "<div></b>", "<p class=ad>x", "<!--", "<script>", "<a b=\"", " class"])
def test_broken_pages_take_linear_time(piece):
    # Malformed markup made up for the test: one piece over and over, with and without an end.
    started = time.process_time()
    for end in ("", "'", ">", "<p>End."):
        html_text.main_text(piece * (250_000 // len(piece)) + end)
    assert time.process_time() - started < 10
    assert html_text.main_text("<p>One <b title='a>b'>two</b><p>three <i x=\"y>four</i> five") == "One two\nthree four five"


def test_groups_by_rare_shingles_divide_no_similar_pair():
    rng = np.random.default_rng(1)
    for percent in (50, 80, 85, 100) * 10:
        bases = [rng.choice(10**6, int(rng.integers(1, 60)), replace=False) for _ in range(5)]
        sets = []
        for _ in range(30):
            kept = bases[rng.integers(5)]
            kept = kept[rng.random(len(kept)) >= rng.choice([0, 0.05, 0.2])]
            sets.append(np.unique(np.r_[kept, rng.choice(10**6, int(rng.integers(1, 5)))]).astype(np.uint64))
        group = np.full(len(sets), -1)
        for number, rows in enumerate(overlap_join.rare_groups(sets, percent)):
            group[rows] = number
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                common = len(np.intersect1d(a, b))
                if 100 * common >= percent * (len(a) + len(b) - common):
                    assert group[i] == group[j] >= 0


def test_a_passage_in_many_sets_puts_none_of_them_in_a_group():
    shared = np.arange(50, dtype=np.uint64)
    sets = [np.r_[shared, np.arange(1000 * i, 1000 * i + 900, dtype=np.uint64)] for i in range(1, 40)]
    assert overlap_join.rare_groups(sets, 80) == []
