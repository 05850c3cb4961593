"""Find personal data in text, disguised or plain, at its place in the source.

Plain e-mail addresses, IPv4 addresses, payment-card and phone numbers are
found by pattern. People also write them so that patterns miss them: with
look-alike letters, spelled digits, or "at" and "dot" in words. A transducer
rewrites those disguises to plain characters and remembers where each piece
came from, the same patterns run over the rewritten text, and what they find
is mapped back to offsets of the original text.

Offsets count code points; ends are exclusive. Null text counts as empty and
yields no spans; every row gives one row, repeated ids and null ids included.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import count_kind, read, spans_text

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like the Latin letter they stand for.
LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
        "ABESIJKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXovi",
        strict=True,
    )
)
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")


def _plain_characters() -> dict[str, str]:
    """Every character that stands for an ASCII one: styled and full-width forms,
    digits of all scripts, look-alike letters; invisible characters stand for nothing."""
    plain = {}
    for code in range(0x250, 0x20000):
        char = chr(code)
        folded = unicodedata.normalize("NFKC", char)
        if len(folded) == 1 and "!" <= folded <= "~":
            plain[char] = folded
        elif (digit := unicodedata.digit(char, None)) is not None and unicodedata.category(char) == "Nd":
            plain[char] = str(digit)
    return plain | LOOKALIKES | dict.fromkeys(INVISIBLE, "")


PLAIN = _plain_characters()
DIGIT_WORD = "|".join(DIGIT_WORDS)
#: Only after a letter or digit, so a run of blanks is read once.
DOT = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+"
DISGUISE = re.compile(
    rf"(?P<at>(?:[\[({{<]\s*(?:at|@)\s*[\])}}>]|&\#64;|&commat;)\s*"
    rf"|(?<=\s)at\s+(?=[a-z0-9-]+(?:{DOT})[a-z0-9]))"
    rf"|(?P<dot>(?<=[a-z0-9])(?:{DOT}|&\#46;|&period;)(?=[a-z0-9]))"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|(?:{DIGIT_WORD})\b))"
    rf"|\b(?P<digit>{DIGIT_WORD})\b",
    re.IGNORECASE,
)
#: Lower-case text in which none of these occurs holds no disguise in words.
DISGUISE_HINTS = (
    re.compile(r"&(?:\#64|\#46|commat|period);"),
    re.compile(r"[\[({<]\s*(?:at|@|\.)\s*[\])}>]"),
    re.compile(rf"\b(?:dot|{DIGIT_WORD})\b"),
    re.compile(r"\bplus\s+[0-9]"),
)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    odd = digits[-1::-2]
    even = digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the next match may start
    at = text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(LOCAL_PART))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of everything written plainly, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


class Rewritten:
    """A text after rewriting, with the way back to the source.

    ``pieces`` lists the rewritten stretches as (start, end) in the source and
    the text that replaces them, in order and without overlaps.
    """

    def __init__(self, source: str, pieces: list[tuple[int, int, str]]):
        parts, self.starts, self.ends, self.source = [], [], [], []
        done = length = 0
        for start, end, plain in pieces:
            length += start - done
            parts += source[done:start], plain
            self.starts.append(length)
            length += len(plain)
            self.ends.append(length)
            self.source.append((start, end))
            done = end
        self.text = "".join([*parts, source[done:]])

    def _locate(self, position: int) -> tuple[int, int]:
        """Source stretch that the character at ``position`` came from."""
        i = bisect_right(self.starts, position) - 1
        if i < 0:
            return position, position + 1
        if position < self.ends[i]:
            return self.source[i]
        origin = self.source[i][1] + position - self.ends[i]
        return origin, origin + 1

    def back(self, start: int, end: int) -> tuple[int, int]:
        return self._locate(start)[0], self._locate(end - 1)[1]

    def touches(self, start: int, end: int) -> bool:
        """Whether any rewritten stretch lies inside [start, end)."""
        i = bisect_right(self.ends, start)
        return i < len(self.starts) and self.starts[i] < end


def _replacement(m: re.Match) -> str:
    if m["digit"]:
        return str(DIGIT_WORDS.index(m["digit"].lower()))
    return {"at": "@", "dot": ".", "plus": "+"}[m.lastgroup]


def _undisguised(text: str) -> list[tuple[int, int, str]]:
    """Disguises in words as (start, end, what they stand for), blanks around an "at" included."""
    pieces, done = [], 0
    for m in DISGUISE.finditer(text):
        start = done + len(text[done : m.start()].rstrip()) if m["at"] else m.start()
        pieces.append((start, m.end(), _replacement(m)))
        done = m.end()
    return pieces


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What only shows after undoing disguises, at its place in ``text``.

    Spans that lie inside a plain span of the same kind add nothing and are left out.
    """
    steps = []
    current = text
    if not text.isascii() and not PLAIN.keys().isdisjoint(set(text)):
        pieces = [(i, i + 1, PLAIN[char]) for i, char in enumerate(text) if char in PLAIN]
        steps.append(Rewritten(text, pieces))
        current = steps[-1].text
    lowered = current.lower()
    if any(hint.search(lowered) for hint in DISGUISE_HINTS):
        pieces = _undisguised(current)
        if pieces:
            steps.append(Rewritten(current, pieces))
            current = steps[-1].text
    if not steps:
        return []
    added = set()
    for start, kind, end in plain_spans(current):
        rewritten = False
        for step in reversed(steps):
            rewritten |= step.touches(start, end)
            start, end = step.back(start, end)
        if rewritten and not any(k == kind and s <= start and end <= e for s, k, e in plain):
            added.add((start, kind, end))
    return sorted(added)


SPANS = "array<struct<kind:string,start:long,end:long,disguised:boolean>>"
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = []
        for value in batch.column(1):
            text = value.as_py() or ""
            plain = plain_spans(text)
            spans = [(*span, False) for span in plain]
            spans += [(*span, True) for span in disguised_spans(text, plain)]
            column.append(
                [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in sorted(spans)]
            )
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(column, _ARROW_SPANS)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row: spans in order of start, then of KINDS."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, f"doc_id long, spans {SPANS}")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much plain personal data it holds, a digest of those spans,
    and all spans, disguised ones included."""
    found = find_personal_data(read(spark, tables_dir, "documents", "doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        "doc_id",
        *[count_kind(plain, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(plain), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )
