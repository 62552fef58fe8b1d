"""Sets of word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ratebook.llm.text_columns import text_bytes
from ratebook.llm.word_hashes import LOWER, mixed, span_hashes, window_hashes, word_spans

# Everything but the ASCII white space characters.
WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as hashes, ascending within each text, and where each
    text's begin (with the end).

    ASCII capitals count as small letters.  A text of fewer than ``size`` words is one shingle
    of all its words; one without words has none."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD_BYTES)
    words = span_hashes(data, starts, ends)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    shingles = window_hashes(words, size)
    whole = text_of[: len(shingles)] == text_of[size - 1 :]
    owners, hashes = [text_of[: len(shingles)][whole]], [shingles[whole]]
    for i in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size)):
        some = words[first[i] : first[i + 1]]
        owners.append(np.array([i]))
        hashes.append(mixed(window_hashes(some, len(some)) + np.uint64(len(some))))
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])][: len(found)]
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_hashes(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
    return mixed(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64))
