"""Find personal data, plain or disguised, with exact positions in the source text.

Plain identifiers are found in the text as it stands.  Then small transducers
rewrite known disguises (look-alike letters, spelled-out digits, "at" and
"dot" written as words or in brackets) and keep, for every character they
write, the stretch of source text it came from.  The same finders run over the
rewritten text, and what they find there is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Not starting inside a run of digits keeps the search linear and finds the same.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def find_emails(text: str) -> list[Span]:
    """Leftmost, non-overlapping ``local@domain.tld``; looks left from each @."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((start, end))
        at = text.find("@", max(at + 1, end))
    return spans


def find_ips(text: str) -> list[Span]:
    return [m.span() for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_cards(text: str) -> list[Span]:
    spans = []
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(m.span())
    return spans


def find_phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m.group())) <= 15]


FINDERS: dict[str, Callable[[str], list[Span]]] = {
    "email": find_emails, "ip": find_ips, "card": find_cards, "phone": find_phones}

# Letters of other scripts that look like a Latin one.
_LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсхуԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
                       "ABESIJKMHOPCTXYaesijopcxydhqwABEZHIKMNOPTYXoa"))
_SIGNS = {"․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", " ": " "}
_INVISIBLE = "​‌‍⁠﻿­"
_FOREIGN = re.compile(r"[ ­Ͱ-ԯ٠-٩۰-۹०-९"
                      r"​-‍‐-–․⁠。﻿！-～]")
_DIGIT_WORDS = dict(zero="0", one="1", two="2", three="3", four="4", five="5", six="6",
                    seven="7", eight="8", nine="9")
_ONE_WORD = "|".join(_DIGIT_WORDS)
_MORE_WORDS = rf"(?:[ ,-]+(?:dot[ ,-]+)?(?:{_ONE_WORD}))"
# Spelled digits, with "plus" before and "dot" between them: four or more in a row, or any number beside a digit.
_SPELLED = re.compile(rf"(?i)\b(?:plus[ ,-]+)?(?:{_ONE_WORD})(?:{_MORE_WORDS}{{3,}}\b"
                      rf"|{_MORE_WORDS}{{0,2}}(?=[ ,.()-]{{1,3}}(?:dot[ ,-]+)?[0-9]))"
                      rf"|(?:(?<=[0-9][ ,.()-])|(?<=[0-9][ ,.()-]{{2}})|(?<=[0-9] dot ))(?:{_ONE_WORD}){_MORE_WORDS}{{0,2}}\b")
_SPELLED_PART = re.compile(rf"(?i)plus|dot|{_ONE_WORD}")
_BRACKETED = re.compile(r"(?i)\s{0,3}[\[({<]\s{0,3}(at|dot|@|\.)\s{0,3}[\])}>]\s{0,3}")
# "name at host dot tld": the words only count where both appear in this order.
_WORDED = re.compile(r"(?i)(?<=[a-z0-9]) {1,3}at {1,3}(?=[a-z0-9.-]{1,63}(?: {1,3}dot {1,3}[a-z0-9-]{1,63})+)"
                     r"|(?<=[a-z0-9]) {1,3}dot {1,3}(?=[a-z0-9])")
# Whether a lower-cased text can hold one of these disguises.
_DISGUISED = re.compile(rf"[ \n,-](?:{_ONE_WORD})[ ,.()-]+(?:dot[ ,-]+)?(?:{_ONE_WORD}|[0-9])"
                        rf"|[0-9][ ,.()-]{{1,2}}(?:{_ONE_WORD})\b")
_SIGN_IN_BRACKETS = re.compile(r"[\[({<]\s{0,3}(?:at|dot|@|\.)\s{0,3}[\])}>]")


class Rewriting:
    """A text with, for each character, the stretch of the source it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts = range(len(text))
        self.ends = range(1, len(text) + 1)

    def replace(self, pattern: re.Pattern[str], write: Callable[[re.Match[str]], list[tuple[str, int, int]]]) -> None:
        """Rewrite each match as pieces (character, start and end within the current text)."""
        out, starts, ends, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            out.append(self.text[last:m.start()])
            starts.extend(self.starts[last:m.start()])
            ends.extend(self.ends[last:m.start()])
            for char, a, b in write(m):
                out.append(char)
                starts.append(self.starts[a])
                ends.append(self.ends[b - 1])
            last = m.end()
        if last:
            out.append(self.text[last:])
            starts.extend(self.starts[last:])
            ends.extend(self.ends[last:])
            self.text, self.starts, self.ends = "".join(out), starts, ends

    def source_span(self, span: Span) -> Span:
        return self.starts[span[0]], self.ends[span[1] - 1]


def _plain(char: str) -> str:
    if char in _INVISIBLE:
        return ""
    if "！" <= char <= "～":
        return chr(ord(char) - 0xFEE0)
    if (digit := unicodedata.decimal(char, None)) is not None:
        return str(digit)
    return _SIGNS.get(char) or _LOOKALIKES.get(char, char)


def _write_sign(m: re.Match[str]) -> list[tuple[str, int, int]]:
    word = m.group(1) if m.re is _BRACKETED else m.group().strip()
    return [("@" if word.lower() in ("at", "@") else ".", m.start(), m.end())]


def _write_digits(m: re.Match[str]) -> list[tuple[str, int, int]]:
    signs = _DIGIT_WORDS | {"plus": "+", "dot": "."}
    return [(signs[p.group().lower()], m.start() + p.start(), m.start() + p.end())
            for p in _SPELLED_PART.finditer(m.group())]


def undisguised(text: str) -> Rewriting | None:
    """The text with disguises rewritten; None where it has none."""
    foreign = not text.isascii() and _FOREIGN.search(text) is not None
    low = " " + text.lower()
    if not (foreign or " dot " in low or _SIGN_IN_BRACKETS.search(low) or _DISGUISED.search(low)):
        return None
    plain = Rewriting(text)
    if foreign:
        plain.replace(_FOREIGN, lambda m: [(c, m.start(), m.end()) for c in _plain(m.group())])
    plain.replace(_SPELLED, _write_digits)
    plain.replace(_BRACKETED, _write_sign)
    plain.replace(_WORDED, _write_sign)
    return plain


def identifiers(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All (kind, start, end, plain) of a text, by kind and start.

    Positions count code points and the end is exclusive.  ``plain`` tells
    identifiers that stand undisguised in the source; a disguised one may
    hold such a one as a part, but never lies within it.  Null and empty texts have none.
    """
    if not text:
        return []
    found = {kind: finder(text) for kind, finder in FINDERS.items()}
    hidden: dict[str, list[Span]] = {kind: [] for kind in FINDERS}
    if plain := undisguised(text):
        taken = sorted(span for spans in found.values() for span in spans)
        for kind, finder in FINDERS.items():
            spans = [plain.source_span(span) for span in finder(plain.text)]
            hidden[kind] = _not_within(spans, taken)
    return [(kind, start, end, is_plain) for kind in FINDERS
            for start, end, is_plain in sorted([(*s, True) for s in found[kind]] + [(*s, False) for s in hidden[kind]])]


def _not_within(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that none of ``taken`` covers whole; both are sorted."""
    kept, i, reach = [], 0, 0
    for start, end in spans:
        while i < len(taken) and taken[i][0] <= start:
            reach = max(reach, taken[i][1])
            i += 1
        if reach < end:
            kept.append((start, end))
    return kept


def find_identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, identifiers) for each row of ``docs`` (doc_id, text).

    ``identifiers`` lists structs (kind, start, end, plain); repeated rows stay
    repeated and an empty table gives an empty one.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "plain"), x)) for x in identifiers(text.as_py())]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.struct(fields)))], ["doc_id", "identifiers"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              "identifiers array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>")
