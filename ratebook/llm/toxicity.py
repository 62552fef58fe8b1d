"""Toxicity scores from confirmed toxic examples and unlabelled text only.

A linear numpy classifier over words and their beginnings, and over all short strings of text
without spaces between words, is trained by non-negative
positive-unlabelled learning: the risk on clean text is the risk on all unlabelled text less
what the toxic share in it (the class prior) contributes, and that estimate is kept from
going below zero, which would be over-fitting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.sampling import sampled_texts
from ratebook.llm.text_columns import column, text_bytes, with_text_results
from ratebook.llm.word_hashes import LOWER, span_hashes, word_spans

# Bytes of a word that make a feature; the last takes words of any usual length whole.
PREFIXES = (5, 7, 10, 64)
# Bytes of the strings taken at every character of a run of letters that may hold several words:
# two and four characters of Chinese, Japanese or Thai.
STRINGS = (6, 12)
# Longer runs than this are no usual word.
LONG_RUN = 32
BUCKET_BITS = 20
# Lower-case ASCII letters and everything beyond ASCII.
LETTER = np.array([97 <= b < 123 or b >= 128 for b in range(256)])


def _places_in_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every character's place in runs that may hold several words, and the number of its run.

    These are long runs and those with two characters of three bytes or more."""
    wide = np.concatenate([[0], np.cumsum(data >= 0xE0)])
    runs = np.flatnonzero((ends - starts > LONG_RUN) | (wide[ends] - wide[starts] > 1))
    sizes = (ends - starts)[runs]
    run = np.repeat(runs, sizes)
    at = np.arange(len(run)) + np.repeat(starts[runs] - np.cumsum(sizes) + sizes, sizes)
    first = data[at] & 0xC0 != 0x80
    return at[first], run[first]


def word_buckets(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs of all words, word beginnings and strings inside runs of
    several words; ``wanted`` marks the buckets to report."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, LETTER)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    spans = [(text_of, starts, np.minimum(ends, starts + size)) for size in PREFIXES]
    at, run = _places_in_runs(data, starts, ends)
    for size in STRINGS if len(at) else ():
        whole = at + size <= ends[run]
        spans.append((text_of[run[whole]], at[whole], at[whole] + size))
    found = []
    for owner, first_byte, end in spans:
        buckets = (span_hashes(data, first_byte, end) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        keep = slice(None) if wanted is None else wanted[buckets]
        found.append((owner[keep] << BUCKET_BITS) | buckets[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class PositiveUnlabelledModel:
    """Weights of the word buckets, and the score of a text that has none of them."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, bucket = word_buckets(texts, self.weights != 0)
        return _sigmoid(np.bincount(text, weights=self.weights[bucket], minlength=len(texts)) + self.bias)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.1, least_lift: float = 3.0) -> PositiveUnlabelledModel:
    """Train on the buckets of toxic and of unlabelled texts.

    Only buckets ``least_lift`` times as common in toxic as in unlabelled text, and by five
    standard errors at least, get a weight.
    Without toxic examples every text scores 0."""
    size = 1 << BUCKET_BITS
    if not positive or not unlabelled:
        return PositiveUnlabelledModel(np.zeros(size), -30.0)

    def rows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts).astype(np.int64)

    (p_row, p_bucket), (u_row, u_bucket) = rows(positive), rows(unlabelled)
    n_p, n_u = len(positive), len(unlabelled)
    in_p, in_u = np.bincount(p_bucket, minlength=size), np.bincount(u_bucket, minlength=size)
    usual = (in_u + 1) / (n_u + 2)
    used = np.flatnonzero((in_p / n_p > least_lift * usual) & (in_p / n_p - usual > 5 * np.sqrt(usual / n_p)))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    p_row, p_at = p_row[place[p_bucket] >= 0], place[p_bucket][place[p_bucket] >= 0]
    u_row, u_at = u_row[place[u_bucket] >= 0], place[u_bucket][place[u_bucket] >= 0]

    theta = np.zeros(len(used) + 1)  # the last is the bias
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z_p = np.bincount(p_row, weights=theta[p_at], minlength=n_p) + theta[-1]
        z_u = np.bincount(u_row, weights=theta[u_at], minlength=n_u) + theta[-1]
        clean_risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        as_clean_p, as_clean_u = prior * _sigmoid(z_p) / n_p, _sigmoid(z_u) / n_u
        if clean_risk >= 0:
            g_p, g_u = -prior * (1 - _sigmoid(z_p)) / n_p - as_clean_p, as_clean_u
        else:  # step back from the over-fitted estimate
            g_p, g_u = as_clean_p, -as_clean_u
        gradient = 1e-4 * theta
        gradient[:-1] += np.bincount(p_at, weights=g_p[p_row], minlength=len(used)) + np.bincount(u_at, weights=g_u[u_row], minlength=len(used))
        gradient[-1] = g_p.sum() + g_u.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(size)
    weights[used] = theta[:-1]
    return PositiveUnlabelledModel(weights, float(theta[-1]))


def _text_buckets(docs: DataFrame) -> list[np.ndarray]:
    """The buckets of every text of a bounded table."""

    def run(texts: pa.Array) -> list[pa.Array]:
        text, bucket = word_buckets(texts)
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(bucket.astype(np.int32)))]

    found = with_text_results(docs.select("text"), "text", "buckets array<int>", lambda: run, keep_text=False).toArrow()
    return [x for chunk in found["buckets"].chunks for x in np.split(np.asarray(chunk.values), np.asarray(chunk.offsets)[1:-1])] if found.num_rows else []


def fit_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, text_column: str = "text", most_toxic: int = 3000, most_unlabelled: int = 9000) -> PositiveUnlabelledModel:
    """Train on at most about ``most_toxic`` toxic and ``most_unlabelled`` other texts (twice as many for odd hashes)."""
    some = [sampled_texts(df, text_column, n) for df, n in ((toxic, most_toxic), (unlabelled, most_unlabelled))]
    return fit(*map(_text_buckets, some), prior=prior)


def with_toxicity(docs: DataFrame, model: PositiveUnlabelledModel, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1.  Null and empty texts get the score of a text
    without any telling word; an existing column of the name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(docs, text_column, "toxicity double", lambda: lambda texts: [pa.array(shared.value.score(texts))], keep_text)


def toxic_share(labels: DataFrame, label: str = "toxic") -> float:
    """The class prior: the share of toxic rows among those checked, within (0, 1)."""
    share = labels.agg(F.avg(column(label).cast("double"))).first()[0] or 0.0
    return min(max(share, 0.001), 0.9)
