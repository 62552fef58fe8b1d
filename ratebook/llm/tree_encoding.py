"""Byte-pair encoding and decoding of whole texts, with long unsplit text encoded as a tree.

A run of text that the tokenizer's splitter does not cut (no white space for thousands of
characters) is halved until the pieces are short.  The pieces are encoded in parallel, and
neighbours are then concatenated pairwise: a window of text around the join is encoded again
and grows until its tokens agree with those of both sides.  Two byte-pair encodings that share
a token can be exchanged at it, so the result equals the encoding of the text in one go."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ratebook.llm.piece_encoding import ENCODED_BYTES, worker_encoder
from ratebook.llm.text_columns import with_text_results

LEAF = 512
WINDOW = 32
# Characters around a cut that the splitter's pattern may look at.
MARGIN = 4
# Characters that normalisation never merges with the one before: Latin, Greek and Cyrillic
# letters and signs in composed form, and Han.
STARTER = re.compile("[\x20-˿Α-҂一-鿿]")

Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def _encoded(encoding, offset: int) -> Encoded:
    spans = np.array(encoding.offsets, np.int64).reshape(-1, 2) + offset
    return np.array(encoding.ids, np.int64), spans[:, 0], spans[:, 1]


def _shared(a: Encoded, b: Encoded, low: int, high: int) -> tuple[int, int] | None:
    """Where both have the same token within [low, high): its index in each."""

    def tokens(x: Encoded) -> dict[tuple, int]:
        ids, starts, ends = x
        first, last = np.searchsorted(starts, (low, high))
        # A character that is cut into several tokens does not say which of them is meant.
        return {
            (int(ids[i]), int(starts[i]), int(ends[i])): i
            for i in range(first, last)
            if ends[i] <= high and (i == 0 or starts[i - 1] < starts[i]) and (i + 1 == len(ids) or starts[i] < starts[i + 1])
        }

    mine, other = tokens(a), tokens(b)
    return next(((i, other[k]) for k, i in mine.items() if k in other), None)


def _boundary(text: str, at: int, low: int, high: int, step: int) -> int:
    """The nearest place from ``at`` in the direction of ``step`` where text can be cut, or the end there."""
    while low < at < high and not STARTER.match(text[at]):
        at += step
    return min(max(at, low), high)


def _joined(tokenizer: Tokenizer, text: str, left: Encoded, right: Encoded, low: int, cut: int, high: int) -> Encoded:
    """The encoding of text[low:high] from those of text[low:cut] and text[cut:high]."""
    width = WINDOW
    while True:
        begin = _boundary(text, cut - width, low, high, -1)
        end = _boundary(text, cut + width, low, high, 1)
        middle = _encoded(tokenizer.encode(text[begin:end], add_special_tokens=False), begin)
        head = (0, 0) if begin == low else _shared(left, middle, begin + MARGIN, cut - MARGIN)
        tail = (len(right[0]), len(middle[0])) if end == high else _shared(right, middle, cut + MARGIN, end - MARGIN)
        if head and tail:
            return tuple(np.concatenate([a[: head[0]], m[head[1] : tail[1]], b[tail[0] :]]) for a, m, b in zip(left, middle, right, strict=True))
        width *= 2


def encode_tree(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """The ids of a long text, equal to ``tokenizer.encode(text, add_special_tokens=False).ids``."""
    cuts = [0]
    size = len(text)
    while size > leaf:
        size /= 2
    pieces = round(len(text) / size) if size else 1
    for i in range(1, pieces):
        at = _boundary(text, round(i * size), cuts[-1], len(text), 1)
        if cuts[-1] < at < len(text):
            cuts.append(at)
    cuts.append(len(text))
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    nodes = [(a, b, _encoded(e, a)) for a, b, e in zip(cuts, cuts[1:], leaves)]
    while len(nodes) > 1:
        pairs = [(a[0], b[1], _joined(tokenizer, text, a[2], b[2], a[0], b[0], b[1])) for a, b in zip(nodes[::2], nodes[1::2])]
        nodes = pairs + nodes[len(pairs) * 2 :]
    return nodes[0][2][0].tolist()


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` (unsigned 32-bit little-endian integers in one binary value)
    and ``decoded``, what the tokenizer makes of them again.

    A null or empty text has no tokens and decodes to an empty text.  Other columns and
    repeated rows stay; existing columns of the two names are replaced."""

    def run_task():
        encoder = worker_encoder(tokenizer_path, encode_tree)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids, at = encoder.encode(texts)
            packed = ids.astype("<u4")
            binary = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(packed)])
            decoded = []
            for i in range(0, len(texts), 200):
                stop = min(i + 200, len(texts))
                some = ids[at[i] : at[stop]].tolist()
                decoded += encoder.tokenizer.decode_batch([some[a - at[i] : b - at[i]] for a, b in zip(at[i:stop], at[i + 1 : stop + 1])], skip_special_tokens=False)
            return [binary, pa.array(decoded, pa.string())]

        return run

    return with_text_results(docs, text_column, "token_ids binary, decoded string", run_task, keep_text, ENCODED_BYTES)
