"""Byte-pair encoding of many texts that encodes every distinct piece of text once per worker.

A text is cut where the tokenizer's own splitter always cuts: before white space that follows
a printable ASCII character, before closing punctuation after an ASCII letter, and after a
single line feed between two words.  Pieces therefore encode alone exactly as they do in
place, and a corpus repeats most of its pieces."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratebook.llm.text_columns import text_bytes


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


SPACE = _table(" \t\n\r\v\f")
PRINTABLE = _table("".join(map(chr, range(0x21, 0x7F))))
LETTER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
CLOSING = _table('.,;:!?)"')

# White space that only Unicode knows; pieces with it are encoded one by one.
WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")

# Pieces that a worker remembers, the first it meets; frequent ones are among them.
MOST_PIECES = 400_000
# Bytes of text to encode at a time: each call looks all its pieces up among the remembered ones.
ENCODED_BYTES = 2 << 20
# Texts that mark the end of a piece, if the tokenizer gives them one id of their own.
SEPARATORS = ("\n", " \x01 ")


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin in the texts' bytes, with the end of the last."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        cut[1:-1] = (SPACE[here] & PRINTABLE[before]) | (CLOSING[here] & LETTER[before])
        cut[2:-1] |= (data[1:-1] == 10) & PRINTABLE[data[:-2]] & LETTER[data[2:]]
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with one tokenizer, reusing the ids of pieces seen before.

    ``encode_long`` encodes the pieces of more than ``long_bytes`` bytes."""

    def __init__(self, path: str, encode_long: Callable[[Tokenizer, str], list[int]] | None = None, long_bytes: int = 2048):
        self.tokenizer = load_tokenizer(path)
        self.encode_long, self.long_bytes = encode_long, long_bytes
        for token in self.tokenizer.get_added_tokens_decoder().values():
            data = np.frombuffer(token.content.encode(), np.uint8)
            if len(piece_starts(data, np.array([0, len(data)]))) > 2:
                raise ValueError(f"the special token {token.content!r} would be cut into pieces")
        self.separator, self.separator_id = next(((s, i) for s in SEPARATORS if (i := self._own_id(s)) is not None), (None, None))
        self.pieces = pa.array([], pa.binary())
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _own_id(self, separator: str) -> int | None:
        """The id of a separator, if pieces beside it encode as they do alone."""
        pieces = [" word", ",", "Word", " a", '."', " 12", "é", " ..."]
        alone = [self._ids(p) for p in pieces]
        joined = self._ids(separator.join(pieces))
        mark = joined[len(alone[0]) : len(alone[0]) + 1]
        expected = [x for ids in alone for x in [*ids, *mark]][:-1]
        return mark[0] if joined == expected and not any(mark[0] in ids for ids in alone) else None

    @staticmethod
    def _stands_alone(piece: str, mark: str) -> bool:
        """Whether a piece may encode otherwise between separators."""
        if not piece or mark in piece or len(piece) > 256 or piece[-1] <= " " or (piece[0] <= " " and piece[1] <= " "):
            return True
        return not piece.isascii() and WIDE_SPACE.search(piece) is not None

    def _encode_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces, one after the other, and how many each has."""
        texts = [p.decode() for p in pieces.to_pylist()]
        mark = (self.separator or " ").strip(" ")
        alone = [i for i, t in enumerate(texts) if self._stands_alone(t, mark)] if self.separator else range(len(texts))
        found: dict[int, list[int]] = {}
        short = [i for i in alone if not self.encode_long or len(texts[i]) <= self.long_bytes]
        for i, e in zip(short, self.tokenizer.encode_batch_fast([texts[i] for i in short], add_special_tokens=False), strict=True):
            found[i] = e.ids
        for i in alone:
            if i not in found:
                found[i] = self.encode_long(self.tokenizer, texts[i])
        rest = [i for i in range(len(texts)) if i not in found]
        counts = np.zeros(len(texts), np.int64)
        parts = []
        if rest:
            groups = [rest[i : i + 500] for i in range(0, len(rest), 500)]
            encoded = self.tokenizer.encode_batch_fast([self.separator.join([texts[i] for i in g] + [""]) for g in groups], add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.int32) for e in encoded])
            ends = np.flatnonzero(ids == self.separator_id)
            counts[rest] = np.diff(ends, prepend=-1) - 1
            parts.append(np.delete(ids, ends))
        order = rest + list(found)
        parts += [np.array(x, np.int32) for x in found.values()]
        for i, x in found.items():
            counts[i] = len(x)
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        if not found:
            return flat, counts
        at = np.zeros(len(texts), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        return flat[spans(at, counts)], counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's begin (with the end)."""
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        if len(starts) < 2:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.pieces)
        new = coded.dictionary.filter(known.is_null())
        at = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self.pieces) + np.arange(len(new))
        known_ids, known_starts = self.ids, self.starts
        if len(new):
            ids, counts = self._encode_new(new)
            known_ids = np.concatenate([known_ids, ids])
            known_starts = np.concatenate([known_starts, known_starts[-1] + np.cumsum(counts)])
            if len(self.pieces) + len(new) <= MOST_PIECES:
                self.pieces, self.ids, self.starts = pa.concat_arrays([self.pieces, new]), known_ids, known_starts
        piece = at[coded.indices.to_numpy()]
        counts = known_starts[piece + 1] - known_starts[piece]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return known_ids[spans(known_starts[piece], counts)], ends[np.searchsorted(starts, offsets)]


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one span after the other."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


_encoders: dict[tuple, PieceEncoder] = {}


def worker_encoder(path: str, encode_long: Callable | None = None, long_bytes: int = 2048) -> PieceEncoder:
    """This Python worker's encoder for a tokenizer; it lasts from one task to the next."""
    key = (path, encode_long, long_bytes)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(path, encode_long, long_bytes)
    return _encoders[key]
