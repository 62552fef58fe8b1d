"""Finds personal data by anchors: one pass over the text for telling strings, then local parsers.

An Aho-Corasick automaton finds at-signs, plus signs, digits, the ``://`` of schemes and cue words
such as "IBAN" or "account".  From each of these a parser for that kind of data reads on to both
sides, up to where the address or number ends, and checks what it has read.  Text without
anchors, which is nearly all of it, is never looked at again."""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.llm.text_columns import named_again, numbered, with_text_results

# In the order in which spans with the same start are listed.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "login", "iban", "account")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Every repeat is possessive: a parser reads each character once.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER = re.compile(r"[0-9]++")
FOUR_PARTS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
LOGIN = re.compile(r"([^\s/?#@:\"'<>]++):([^\s/?#@\"'<>]++)@[A-Za-z0-9.-]++")
IBAN = re.compile(r"[\s:.#-]{0,3}+(?:(?:no|nr|number)\b[\s:.#-]{0,3}+)?+([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})(?![A-Za-z0-9])", re.I)
ACCOUNT = re.compile(r"\s?+(?:(?:no|nr|number)\b|[:#])[\s:.#]{0,3}+([0-9](?:[ -]?[0-9]){5,19}+)(?![A-Za-z0-9])", re.I)

CUES = {"iban": "iban", "account": "account", "acct": "account", "konto": "account", "compte": "account", "cuenta": "account"}

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Whether the check digits of an international account number are right."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


class _Reader:
    """Reads one text from its anchors, which arrive from left to right.

    Each parser returns the span it accepts, and notes how far it has read: a kind's next span
    begins behind its last one, and nothing is read twice."""

    def __init__(self, text: str):
        self.text = text
        self.read = dict.fromkeys([*KINDS, "at"], 0)

    def email(self, at: int) -> Span | None:
        low = max(self.read["email"], self.read["at"])
        self.read["at"] = at + 1
        start = low + len(self.text[low:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(self.text, at + 1) if start < at else None
        if domain is None:
            return None
        self.read["email"] = domain.end()
        return start, domain.end()

    def ip(self, at: int) -> Span | None:
        if at < self.read["ip"]:
            return None
        found = FOUR_PARTS.match(self.text, at)
        self.read["ip"] = (found or NUMBER.match(self.text, at)).end()
        if found and all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in found[0].split(".")):
            return found.span()
        return None

    def card(self, at: int) -> Span | None:
        if at < self.read["card"]:
            return None
        found = GROUPED_DIGITS.match(self.text, at)
        self.read["card"] = found.end() if found else at + 1
        if found and 12 <= len(digits := _digits(found[0])) <= 19 and passes_luhn(digits):
            return found.span()
        return None

    def phone(self, at: int) -> Span | None:
        found = PHONE.match(self.text, at)
        if found is None:
            return None
        end = at + len(found[0].rstrip(" ().-"))
        # The last digit needs a character between itself and the first.
        if end - at >= 4 and 9 <= len(_digits(self.text[at:end])) <= 15:
            return at, end
        return None

    def login(self, at: int) -> Span | None:
        found = LOGIN.match(self.text, at + 3)
        return found.span() if found else None

    def iban(self, at: int) -> Span | None:
        found = IBAN.match(self.text, at)
        if found is None or found.start(1) < self.read["iban"]:
            return None
        # Words may follow the number: it ends where its check digits are right.
        end = found.end(1)
        while end - found.start(1) >= 15:
            number = self.text[found.start(1) : end].replace(" ", "")
            if len(number) >= 15 and number.isascii() and self.text[end - 1] != " " and passes_mod_97(number):
                self.read["iban"] = end
                return found.start(1), end
            end = self.text.rfind(" ", found.start(1), end)
        return None

    def account(self, at: int) -> Span | None:
        found = ACCOUNT.match(self.text, at)
        return found.span(1) if found else None


def _automaton() -> ahocorasick.Automaton:
    """All anchors: the parsers to call and where the anchor's own text begins or ends."""
    anchors = ahocorasick.Automaton()
    anchors.add_word("@", (("email",), 0))
    anchors.add_word("+", (("phone",), 0))
    anchors.add_word("://", (("login",), -2))
    for digit in "0123456789":
        anchors.add_word(digit, (("ip", "card"), 0))
    for cue, kind in CUES.items():
        for spelt in (cue, cue.capitalize(), cue.upper()):
            anchors.add_word(spelt, ((kind,), 1))
    anchors.make_automaton()
    return anchors


def finder() -> Callable[[str], list[tuple[str, int, int]]]:
    """A function that lists a text's personal data as (kind, start, end), by start and kind."""
    anchors, order = _automaton(), {kind: i for i, kind in enumerate(KINDS)}

    def find(text: str) -> list[tuple[str, int, int]]:
        reader, found = _Reader(text), []
        for end, (kinds, shift) in anchors.iter(text):
            for kind in kinds:
                span = getattr(reader, kind)(end + shift)
                if span:
                    found.append((kind, *span))
        return sorted(set(found), key=lambda s: (s[1], order[s[0]], s[2]))

    return find


def find_personal_data(docs: DataFrame, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``personal``: the kind, start and end (in characters) of all personal data.

    Spans of one kind do not overlap, those of different kinds may.  E-mail addresses, IP
    addresses, card and phone numbers are found wherever they stand; logins after ``://``, IBANs
    and account numbers after their cue words.  Null and empty texts have none.  Other columns
    and repeated rows stay; an existing ``personal`` is replaced."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run_task():
        find = finder()
        return lambda texts: [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find(t)] for t in texts.to_pylist()], kind)]

    return with_text_results(docs, text_column, "personal array<struct<kind:string,start:int,end:int>>", run_task, keep_text)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """A text with a mark such as ``[email]`` for each stretch of personal data.

    Spans that overlap become one mark, named for the first."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with marks instead of personal data; null texts become empty, all other columns stay."""

    def run_task():
        find = finder()
        return lambda texts: [pa.array([masked(t, find(t)) for t in texts.to_pylist()], pa.string())]

    place = docs.columns.index(text_column)
    return named_again(with_text_results(numbered(docs), f"c{place}", f"c{place} string", run_task, keep_text=False), docs)
