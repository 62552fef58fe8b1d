"""Text quality from overlapping rules of thumb, without labelled documents.

Each labeller votes good, bad or not at all.  Expectation-maximisation over the counts of all
vote patterns of the corpus estimates how accurate every labeller is; the resulting posterior
labels train a linear scorer over hashed character shapes, which scores every document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.sampling import sampled_texts
from ratebook.llm.text_columns import column, named_again, numbered, text_bytes, with_text_results
from ratebook.llm.word_hashes import LOWER, span_hashes, word_spans

NOT_SPACE = np.array([b > 32 for b in range(256)])
UPPER, LOWER_CASE = (np.array([a <= b < a + 26 for b in range(256)]) for a in (65, 97))
SIGN = np.array([b in b"#$%&*+/<=>@[\\]^_`{|}~" for b in range(256)])
SHOUT = np.array([b in b"!?" for b in range(256)])
END_SIGN = SIGN | SHOUT

# Per labeller, what it measures, and from which value it votes good (below) or bad (above).
LABELLERS = {
    "signs per character": (0.02, 0.06),
    "capitals per letter": (0.2, 0.5),
    "shouts per word": (0.05, 0.3),
    "words that end in a sign": (0.05, 0.3),
    "words that repeat the last": (0.05, 0.25),
    "words seen before": (0.7, 0.75),
}
# With fewer words a text gives no vote on shares of words.
LEAST_WORDS = 8
# "Words seen before" grows with length; it votes on windows of this many words.
SEEN_WINDOW = 40

# The share of good texts that a labeller may call bad.
MOST_FALSE_ALARMS = 0.0005

BUCKETS = 1 << 10
SLICE_TEXTS = 2000


def _per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[at[1:]] - sums[at[:-1]]


def measures(texts: pa.Array) -> np.ndarray:
    """What the labellers measure: a row for each text, NaN where a text is too short."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(LOWER[data], starts, ends)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    repeats = np.r_[False, (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])][: len(words)]
    window = (np.arange(len(words)) - first[text_of]) // SEEN_WINDOW
    place = np.lexsort((words, window, text_of))
    same = np.r_[False, (words[place][1:] == words[place][:-1]) & (window[place][1:] == window[place][:-1]) & (text_of[place][1:] == text_of[place][:-1])][: len(words)]
    seen = np.zeros(len(words), bool)
    seen[place] = same
    n_words, n_bytes = np.diff(first).astype(float), np.diff(offsets).astype(float)
    capitals, small = _per_text(UPPER[data], offsets), _per_text(LOWER_CASE[data], offsets)
    n_words[n_words < LEAST_WORDS] = np.nan
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.stack(
            [
                _per_text(SIGN[data], offsets) / np.where(np.isnan(n_words), np.nan, n_bytes),
                capitals / np.where(np.isnan(n_words), np.nan, capitals + small),
                _per_text(SHOUT[data], offsets) / n_words,
                _per_text(END_SIGN[data[ends - 1]], first) / n_words,
                _per_text(repeats, first) / n_words,
                _per_text(seen, first) / n_words,
            ],
            axis=1,
        )


def votes(texts: pa.Array) -> np.ndarray:
    """One number for the votes of all labellers on each text: digits 0 (none), 1 (good), 2 (bad)."""
    found, pattern = measures(texts), np.zeros(len(texts), np.int64)
    for i, (good, bad) in enumerate(LABELLERS.values()):
        pattern = pattern * 3 + np.where(found[:, i] < good, 1, 0) + np.where(found[:, i] > bad, 2, 0)
    return pattern


def _digits(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELLERS) - 1, -1, -1) % 3


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Per vote pattern the probability that its texts are good, and per labeller how often it
    votes 0, 1 and 2 on bad and on good texts."""
    cast = _digits(patterns)
    one_hot = np.eye(3)[cast]
    good = np.where((cast == 2).any(1), 0.1, 0.9)
    rates = np.zeros((2, len(LABELLERS), 3))
    for _ in range(steps):
        share = np.empty(2)
        for k, weight in enumerate((counts * (1 - good), counts * good)):
            rates[k] = (np.einsum("p,plv->lv", weight, one_hot) + 0.5) / (weight.sum() + 1.5)
            if k:  # good text is rarely called bad; else a rare kind of bad text could pass as good
                over = np.maximum(rates[k, :, 2] - MOST_FALSE_ALARMS, 0)
                rates[k, :, 2] -= over
                rates[k, :, 1] += over
            share[k] = (weight.sum() + 1) / (counts.sum() + 2)
        log = [np.log(share[k]) + np.einsum("plv,lv->p", one_hot, np.log(rates[k])) for k in (0, 1)]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good, rates


def shape_features(texts: pa.Array) -> np.ndarray:
    """Per text, how its character shapes are spread over the hash buckets (rows of length 1).

    A shape is three neighbouring characters with letters told apart by case only; the last
    bucket holds the share of words that repeat the word before them."""
    data, offsets = text_bytes(texts)
    kind = np.arange(256, dtype=np.int64)
    kind[97:123], kind[128:], kind[65:91], kind[48:58], kind[:33] = 97, 97, 65, 48, 32
    coded = kind[data]
    n = max(0, len(coded) - 2)
    bucket = (coded[:n] * 7919 + coded[1 : n + 1] * 104729 + coded[2 : n + 2] * 1299709) % 1000003 % (BUCKETS - 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = text_of[:n] == text_of[2 : n + 2]
    found = np.bincount((text_of[:n] * BUCKETS + bucket)[inside], minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS).astype(np.float32)
    found[:, -1] = found.sum(1) * np.nan_to_num(measures(texts)[:, list(LABELLERS).index("words that repeat the last")])
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """The linear scorer, and the labellers' estimated vote rates on bad and good texts."""

    weights: np.ndarray
    bias: float
    rates: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [shape_features(texts.slice(i, SLICE_TEXTS)) @ self.weights for i in range(0, len(texts), SLICE_TEXTS)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts) + self.bias, -30, 30))) if parts else np.zeros(0)


def fit_quality(docs: DataFrame, text_column: str = "text", most_texts: int = 6000, steps: int = 400) -> QualityModel:
    """Estimate the labellers on the votes of all documents and train the scorer on at most
    about ``most_texts`` of them.  An empty table gives a scorer that finds everything good."""
    texts = docs.select(column(text_column).alias("text"))
    voted = with_text_results(texts, "text", "pattern long", lambda: lambda t: [pa.array(votes(t))], keep_text=False)
    counted = voted.groupBy("pattern").count().orderBy("pattern").toPandas()  # 3 ** labellers rows at most
    if counted.empty:
        return QualityModel(np.zeros(BUCKETS), 30.0, np.zeros((2, len(LABELLERS), 3)))
    patterns = counted["pattern"].to_numpy()
    good, rates = estimate_labels(patterns, counted["count"].to_numpy(float))

    def features(t: pa.Array) -> list[pa.Array]:
        rows = np.concatenate([shape_features(t.slice(i, SLICE_TEXTS)) for i in range(0, len(t), SLICE_TEXTS)]).astype(np.float32)
        return [pa.array(votes(t)), pa.array([r.tobytes() for r in rows], pa.binary())]

    sample = with_text_results(sampled_texts(docs, text_column, most_texts), "text", "pattern long, features binary", lambda: features, keep_text=False).toArrow()
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    y = good[np.searchsorted(patterns, sample["pattern"].to_numpy())]
    balance = np.where(y > 0.5, 0.5 / max(y.mean(), 0.02), 0.5 / max(1 - y.mean(), 0.02))
    theta, mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        error = balance * (1 / (1 + np.exp(-np.clip(x @ theta[:-1] + theta[-1], -30, 30))) - y) / len(y)
        gradient = np.r_[error @ x, error.sum()] + 1e-5 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return QualityModel(theta[:-1], float(theta[-1]), rates)


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, good from 0.5.

    A null or empty text has no shape and gets the scorer's score for that; an existing
    column of the name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(docs, text_column, "quality_score double", lambda: lambda texts: [pa.array(shared.value.score(texts))], keep_text)


def good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the scorer, trained on them, finds good; columns stay."""
    scored = with_quality(numbered(docs), fit_quality(docs, text_column), f"c{docs.columns.index(text_column)}")
    return named_again(scored.where(F.col("quality_score") >= 0.5), docs)
