"""Find benchmark questions in training text, re-parameterised ones included.

A leaked question often comes with other numbers, names or units. Texts are
therefore compared as templates: in each window of five words, numbers, names
and units give way to typed placeholders. Where that leaves fewer than three
plain words, the window grows until it has three, once to the right and once to
the left. Windows of documents and questions are hash-joined. A second form of
each window keeps all words, in lower case, so that a change of capitals hides
nothing.

A window that is the same word for word always counts. Others must be
consistent: along one alignment of question and document, each value of the
question has one new value, the commonest, and windows with another one do not
count.

Before the join, a bitmap of the questions' window hashes, of fixed size
whatever the benchmark's, drops the windows that no question has.

A question leaks where a document holds at least ``coverage`` of its windows.
Questions of fewer than five words are too short to tell and never leak; those
of fewer than three plain words leak word for word only. Null texts hold
nothing. Repeated documents each leak; null ids are kept apart by text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import WordCodes, drop_rows, read, row_key, stage

WINDOW = 5
#: A template says something only if so many of its words are no placeholders.
LEAST_PLAIN = 3
BITMAP_BITS = 23

EDGE = ".,;:!?\"'()[]{}#*$%&|<>€£¥°=+"
#: Also with a unit or more words attached: 5kg, 3-page, 60km/h, 12-year-old.
NUMBER = re.compile(r"[-−+$€£¥]*[0-9][0-9A-Za-zµ²³°.,:/%–-]*")
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion trillion "
    "dozen half".split()
)
UNITS = frozenset(
    "mm cm m km ft yd mi mg g kg t oz lb lbs ml cl l s min h hr ms hz khz mhz ghz w kw kwh v j kj pa bar mph kmh "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet gram grams "
    "kilogram kilograms pound pounds ounce ounces liter liters litre litres second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees".split()
)
#: Kinds of words; all but plain ones are placeholders in templates.
PLAIN_KIND, NUMBER_KIND, NAME_KIND, UNIT_KIND = range(4)
KIND_BITS = 2


def word_code(word: str) -> int:
    """The word's code, with its kind in the lowest KIND_BITS; 0 for mere punctuation."""
    bare = word.strip(EDGE)
    if not bare:
        return 0
    lower = bare.lower()
    kind = PLAIN_KIND
    if NUMBER.fullmatch(bare) or lower.partition("-")[0] in NUMBER_WORDS:
        kind = NUMBER_KIND
    elif lower in UNITS:
        kind = UNIT_KIND
    elif bare[0].isupper() and not bare[1:].isupper():
        kind = NAME_KIND
    return (zlib.crc32(lower.encode()) + UNIT_KIND + 1) << KIND_BITS | kind


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


FACTOR = 0xD1342543DE82EF95


class _Hashes:
    """63-bit hashes of any stretches of ``codes``."""

    def __init__(self, codes: np.ndarray):
        powers = np.full(len(codes) + 1, FACTOR, np.uint64)
        inverse = np.full(len(codes) + 1, pow(FACTOR, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_mix(codes) * np.cumprod(powers)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        mixed = _mix((self.sums[end] - self.sums[start]) * self.inverse[start] + np.uint64(salt))
        return (mixed >> np.uint64(1)).astype(np.int64)


class Windows(NamedTuple):
    """Windows of several texts: which text, the window's place in it, its hash, and its stretch of ``words``."""

    row: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, wanted: np.ndarray) -> Windows:
        return Windows(*(column[wanted] for column in self))


def windows(texts: list[str], codes: WordCodes) -> tuple[Windows, list[str], np.ndarray]:
    """The texts' windows in all forms, in order of texts; all words but punctuation are in
    ``words[place] for place in said``.

    A window without placeholders has one form only.
    """
    words, ends = [], [0]
    for text in texts:
        words += text.split()
        ends.append(len(words))
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    said = np.flatnonzero(code)
    code = code[said]
    bounds = np.searchsorted(said, ends)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first, last = bounds[row], bounds[row + 1]

    kind = code & np.uint64((1 << KIND_BITS) - 1)
    own = code >> np.uint64(KIND_BITS)
    is_plain = kind == PLAIN_KIND
    own_hash, template_hash = _Hashes(own), _Hashes(np.where(is_plain, own, kind))
    place = np.flatnonzero(np.arange(WINDOW, len(code) + WINDOW) <= last)
    before = np.r_[0, np.cumsum(is_plain)]
    n_plain = before[place + WINDOW] - before[place]
    filled = place[(n_plain >= LEAST_PLAIN) & (n_plain < WINDOW)]
    short = place[n_plain < LEAST_PLAIN]

    # where the plain words are, with room at both ends for those that are missing
    plain = np.r_[np.full(LEAST_PLAIN, -1), np.flatnonzero(is_plain), np.full(LEAST_PLAIN, len(code))]
    right = plain[before[short] + 2 * LEAST_PLAIN - 1] + 1
    left = plain[before[short + WINDOW]]
    to_right, to_left = right <= last[short], left >= first[short]
    right, left = right[to_right], left[to_left]
    after, ahead = short[to_right], short[to_left]

    at = np.r_[place, filled, after, ahead]
    start = np.r_[place, filled, after, left]
    end = np.r_[place + WINDOW, filled + WINDOW, right, ahead + WINDOW]
    hashes = np.r_[
        own_hash.of(place, place + WINDOW),
        template_hash.of(filled, filled + WINDOW),
        template_hash.of(after, right, 1),
        template_hash.of(left, ahead + WINDOW, 2),
    ]
    order = np.argsort(row[at], kind="stable")
    return Windows(row[at], at - first[at], hashes, start, end).take(order), words, said


_KEY = "doc_id long, row long"
_ROWS = "window long, place int, slots array<string>"
#: Texts are taken together up to about so many characters.
CHUNK = 1 << 20


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of stretches of about CHUNK characters; nulls become empty."""
    start, held, size = 0, [], 0
    for i, value in enumerate(texts):
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= CHUNK:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def _emit(source: DataFrame, key: str, bitmap: np.ndarray | None, least: int, longest: int | None) -> DataFrame:
    """One row for each window of at most ``longest`` words that the bitmap lets through (if
    given), from texts with at least ``least`` of them."""
    names = [part.split()[0] for part in f"{key}, {_ROWS}".split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(word_code)
        for batch in batches:
            for first, texts in _chunks(batch.column(batch.num_columns - 1)):
                found, words, said = windows(texts, codes)
                if bitmap is not None:
                    bit = found.hash & ((1 << BITMAP_BITS) - 1)
                    known = (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)
                    found = found.take(known & (found.end - found.start <= longest))
                enough = np.bincount(found.row, minlength=len(texts)) >= max(1, least)
                found = found.take(enough[found.row])
                if not len(found.row):
                    continue
                slots = []
                for start, end in zip(found.start.tolist(), found.end.tolist(), strict=True):
                    stretch = [words[i] for i in said[start:end].tolist()]
                    slots.append([w.strip(EDGE).lower() if codes[w] % (1 << KIND_BITS) else "" for w in stretch])
                keys = [column.take(pa.array(found.row + first)) for column in batch.columns[:-1]]
                added = [pa.array(found.hash), pa.array(found.place, pa.int32()), pa.array(slots, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*keys, *added], names)

    return source.mapInArrow(run, f"{key}, {_ROWS}")


def matching_places(found: list[tuple[int, int, list[str], list[str]]]) -> int:
    """How many of a question's places a document holds.

    ``found`` has the windows they share: (shift between the two, place in the
    question, the question's values, the document's values).
    """
    alignments = defaultdict(set)
    for shift, at, asked, given in found:
        values = tuple((a, g) for a, g in zip(asked, given, strict=False) if a and g)
        alignments[shift].add((at, values))
    places = set()
    for held in alignments.values():
        votes = defaultdict(Counter)
        for _, values in held:
            for asked, given in set(values):
                votes[asked][given] += 1
        new = {asked: min(counts, key=lambda g: (-counts[g], g)) for asked, counts in votes.items()}
        for at, values in held:
            if all(a == g for a, g in values) or all(new[a] == g for a, g in values):
                places.add(at)
    return len(places)


def _bitmap(questions: DataFrame) -> np.ndarray:
    """The questions' window hashes, cut to BITMAP_BITS bits, as a bitmap of 1 MB."""
    bits = questions.select(F.col("window").bitwiseAND((1 << BITMAP_BITS) - 1).alias("bit")).distinct()
    flags = np.zeros(1 << BITMAP_BITS, np.uint8)
    flags[bits.toArrow()["bit"].to_numpy()] = 1
    return np.packbits(flags, bitorder="little")


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """(doc_id, row, item_id, coverage) for each question (item_id, text) that a document holds.

    ``row`` is the document's ``row_key``.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    questions = stage(_emit(items, "item_id long", None, 1, None), "benchmark-windows")
    lengths = questions.groupBy("item_id").agg(F.countDistinct("place").alias("places"), F.max(F.size("slots")).alias("longest"))
    shortest, longest = lengths.agg(F.min("places"), F.max("longest")).first()
    least = int(np.ceil(coverage * (shortest or 1)))

    texts = docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text")
    held = _emit(texts, _KEY, _bitmap(questions), least, longest or 0)
    pairs = held.join(questions.select("item_id", "window", F.col("place").alias("at"), F.col("slots").alias("asked")), "window")

    shared = F.struct((F.col("place") - F.col("at")).alias("shift"), "at", "asked", F.col("slots").alias("given"))
    together = pairs.groupBy("doc_id", "row", "item_id").agg(F.collect_set("at").alias("ats"), F.collect_list(shared).alias("shared"))
    lengths = lengths.select(F.col("item_id").alias("_item"), "places")
    likely = together.join(lengths, F.col("item_id").eqNullSafe(F.col("_item"))).where(F.size("ats") / F.col("places") >= coverage)
    share = F.udf(matching_places, "int", useArrow=False)("shared") / F.col("places")
    return likely.select("doc_id", "row", "item_id", share.alias("coverage")).where(F.col("coverage") >= coverage)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark question; all columns as they were."""
    return drop_rows(docs, find_leaks(docs, benchmark, coverage))


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark question, with the question and how much of it."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    return find_leaks(docs, read(spark, tables_dir, "benchmark", "item_id", "text")).drop("row")
