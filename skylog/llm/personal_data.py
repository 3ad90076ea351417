"""Finding personal data: patterns propose, checksums confirm, context words weigh.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and international phone numbers are
certain by form. Bank accounts (IBAN, mod 97) are certain by checksum. Numbers that only
look like a national phone or social-security number count when a word nearby says so.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "local_phone", "ssn"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is taken whole or not at all, so a failed start is never tried again inside it.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NEARBY = 40
# Score by form alone, and words that raise or lower it by half when they stand nearby.
WEIGHED = {
    "local_phone": (LOCAL_PHONE, 0.4, re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono)\b", re.I)),
    "ssn": (SSN, 0.4, re.compile(r"\b(?:ssn|social security|tax id|taxpayer)\b", re.I)),
}
AGAINST = re.compile(r"\b(?:order|invoice|isbn|part|serial|version|example)\b", re.I)

Span = tuple[str, int, int, float]


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check digits of an IBAN without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, leftmost first,
    found from each @ outwards so that texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def _base_spans(text: str) -> Iterator[Span]:
    yield from (("email", a, b, 1.0) for a, b in emails(text))
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", m.start(), m.end(), 1.0
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", m.start(), m.end(), 1.0
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end(), 1.0


def _further_spans(text: str, min_score: float) -> Iterator[Span]:
    for m in IBAN.finditer(text):
        # Words in capitals may follow the account: the longest valid beginning counts.
        for end in range(m.end(), m.start() + 14, -1):
            if text[end - 1] != " " and passes_mod97(text[m.start() : end].replace(" ", "")):
                yield "iban", m.start(), end, 1.0
                break
    for kind, (pattern, score, context) in WEIGHED.items():
        for m in pattern.finditer(text):
            near = text[max(0, m.start() - NEARBY) : m.start()] + " " + text[m.end() : m.end() + NEARBY]
            total = score + 0.5 * bool(context.search(near)) - 0.5 * bool(AGAINST.search(near))
            if total >= min_score:
                yield kind, m.start(), m.end(), total


def personal_spans(text: str | None, min_score: float = 0.6) -> list[Span]:
    """``(kind, start, end, score)`` of personal data in ``text``, in code points, by start
    and then in the order of ``KINDS``. Spans of the base kinds and accounts may overlap;
    one that context words weigh is left out where it overlaps any of the base kinds."""
    if not text:
        return []
    found = list(_base_spans(text))
    taken = sorted((a, b) for _, a, b, _ in found)
    starts, furthest = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    for span in _further_spans(text, min_score):
        # Of the base spans that start before this one ends, the furthest reaches into it or none.
        if span[0] not in WEIGHED or furthest[bisect_left(starts, span[2])] <= span[1]:
            found.append(span)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(documents: DataFrame, min_score: float = 0.6) -> DataFrame:
    """``(doc_id, spans)`` per row of ``documents``, each span with kind, start, end and score.

    Null and empty texts have no spans. Repeated rows each keep theirs.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in personal_spans(t.as_py(), min_score)]
                for t in batch.column("text")
            ]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>")
