"""Group documents that share most of their shingles, runs of a given number of words.

Each distinct set of shingles gets a sketch of 128 coordinates that two sets
share as often as they share elements. Rounds of hashing throw every shingle
into one of the coordinates, which keep the least value seen in the earliest
round; a second half of rounds serves one coordinate each, so all are filled
even for a single shingle. Sets that agree on all four coordinates of some
band become candidates, and every link is confirmed on the full sets.

Groups of copies may be huge, so pairs inside a bucket are not listed. Each
member is first compared with one member of its bucket. Documents linked so far
share a label, and only documents in buckets that still hold several labels go
on. Similar sets must meet early when both are ordered by how common their
shingles are, rarest first, and the smaller of them earlier still, so the rest is
joined on its rarest shingles alone, and only pairs whose remaining shingles
suffice for a link are confirmed. No link between groups is lost, while a bucket
of alike documents costs one comparison for each.

Null and empty texts have no shingles and link with nothing. Rows that repeat an
id with another text are grouped each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import WordCodes, add_columns, drop_rows, read, row_key, stage

#: Words in a shingle unless the caller says otherwise.
SHINGLE = 5
#: Words in a shingle of the report.
REPORT_SHINGLE = 4
#: Links need at least this share, in hundredths, of common shingles.
LEAST = 80
COORDINATES = 128
BAND = 4
#: Texts sketched at a time.
TEXTS = 500
#: Turns of comparing each member of a bucket with one other.
TURNS = 1
#: Shingles are counted in so many slots (a power of two), whatever the input's size.
SLOT_BITS = 20


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_code(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def shingles(text: str, codes: WordCodes, shingle: int) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles of ``shingle`` words; A-Z count as a-z."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    code = np.array([codes[w] for w in words], np.uint64)
    width = min(shingle, len(words))
    mixed = np.full(len(code) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = _mix(mixed * np.uint64(31) + code[i : i + len(mixed)])
    return np.unique(mixed)


ROUND_SEEDS = _mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(elements: np.ndarray) -> np.ndarray:
    """COORDINATES values; two sets agree on each with the chance of their similarity."""
    filled = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < 2 * COORDINATES and filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(2 * COORDINATES, done + max(1, 512 // len(elements))))
        thrown = _mix(elements[None, :] ^ ROUND_SEEDS[rounds][:, None])
        place = (thrown & np.uint64(COORDINATES - 1)).astype(np.int64)
        own = rounds >= COORDINATES
        place[own] = (rounds[own] - COORDINATES)[:, None]
        value = (thrown >> np.uint64(9)) | (rounds.astype(np.uint64) << np.uint64(55))[:, None]
        np.minimum.at(filled, place.ravel(), value.ravel())
        done = int(rounds[-1]) + 1
    return filled


def _bands(elements: np.ndarray) -> np.ndarray:
    """One key for each band of the sketch; keys of different bands differ."""
    grid = sketch(elements).reshape(-1, BAND)
    keys = np.arange(len(grid), dtype=np.uint64)
    for column in grid.T:
        keys = _mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, row, n_shingles, shingle_set, bands): ``shingle_set`` is equal for equal sets."""

    codes = WordCodes(_word_code)

    def compute(texts: list[str]) -> list[pa.Array]:
        sizes, names, bands = [], [], []
        for text in texts:
            found = shingles(text, codes, shingle)
            sizes.append(len(found))
            names.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            bands.append(_bands(found) if len(found) else None)
        return [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    source = docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text")
    return add_columns(source, "n_shingles long, shingle_set binary, bands array<long>", compute, ["doc_id", "row"], TEXTS)


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """The pairs (a, b) whose texts (id, text) are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(_word_code)
        known, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked = []
            for b, one, two in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if b != known:  # pairs with the same b follow one another
                    known, other = b, shingles(two.as_py(), codes, shingle)
                own = shingles(one.as_py(), codes, shingle)
                common = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * common >= LEAST * (len(own) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("one"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("two"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "one", "two").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links`` (a, b): the least id that it is connected with.

    Every id points to its least neighbour, pointers are followed to their
    ends, and links between the ends go on in the same way until none is left.
    """
    links = stage(links.select("a", "b"), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
        ends = stage(both.select("id", F.least("id", "to").alias("to")), "pointers")
        while True:
            onward = ends.select(F.col("id").alias("_id"), F.col("to").alias("_to"))
            further = ends.join(onward, F.col("to") == F.col("_id"))
            ends = stage(further.select("id", F.col("_to").alias("to"), (F.col("to") != F.col("_to")).alias("moved")), "pointers")
            if ends.where("moved").isEmpty():
                break
            ends = ends.drop("moved")
        ends = ends.drop("moved")
        if labels is None:
            labels = ends.withColumnRenamed("to", "label")
        else:
            moved = labels.join(ends.withColumnRenamed("id", "_id"), F.col("label") == F.col("_id"), "left")
            labels = stage(moved.select("id", F.coalesce("to", "label").alias("label")), "labels")
        a, b = ends.toDF("a", "_a"), ends.toDF("b", "_b")
        left = links.join(a, "a").join(b, "b").where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        links = stage(left.distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("label"))
    return labels


def _open_buckets(members: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Members (bucket, id, size, label) of buckets with several labels, with the
    bucket's chosen member (head, head_label) and its commonest label."""
    if labels is None:
        labelled = members.withColumn("label", F.col("id"))
    else:
        known = labels.select(F.col("id").alias("_id"), "label")
        labelled = members.join(known, F.col("id") == F.col("_id"), "left").select(
            "bucket", "id", "size", F.coalesce("label", "id").alias("label")
        )
    labelled = stage(labelled, "members")
    order = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
    each = labelled.groupBy("bucket", "label").agg(
        F.count("*").alias("n"), F.min(F.struct(order.alias("order"), "id", "label")).alias("head")
    )
    per_bucket = each.groupBy(F.col("bucket").alias("_bucket")).agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("main"), F.min("head").alias("head")
    )
    mixed = per_bucket.where(F.col("all") > F.col("main.n")).select(
        "_bucket", F.col("head.id").alias("head"), F.col("head.label").alias("head_label"), F.col("main.label").alias("main")
    )
    return labelled.join(mixed, F.col("bucket") == F.col("_bucket")).drop("_bucket")


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(texts: DataFrame, shingle: int) -> np.ndarray:
    """How many texts have a shingle in each slot; a table of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(_word_code)
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _slots(shingles(text.as_py() or "", codes, shingle)), 1)
        used = np.flatnonzero(counts)
        for start in range(0, len(used), 50_000):
            part = used[start : start + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["slot", "n"])

    table = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def _rarest_shingles(texts: DataFrame, shingle: int) -> DataFrame:
    """(id, label, outside, shingle, size, rest) for the shingles by which similar texts must meet.

    With shingles in one common order, two sets that are similar enough have
    their first common one among the first hundredths beyond LEAST of each.
    ``rest`` counts the set's shingles from there on: no more can be common.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_slot_counts(texts, shingle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(_word_code)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                first, sizes = [], []
                for text in part.column(3):
                    found = shingles(text.as_py() or "", codes, shingle)
                    ordered = found[np.lexsort((found, counts.value[_slots(found)]))]
                    sizes.append(len(found))
                    first.append(ordered[: len(found) - -(-LEAST * len(found) // 100) + 1])
                lengths = [len(x) for x in first]
                owner = np.repeat(np.arange(len(first)), lengths)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                size = np.array(sizes, np.int64)[owner]
                columns = [c.take(pa.array(owner)) for c in part.columns[:3]]
                added = [np.concatenate(first).view(np.int64), size, size - place]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *map(pa.array, added)], ["id", "label", "outside", "shingle", "size", "rest"]
                )

    schema = "id long, label long, outside boolean, shingle long, size long, rest long"
    return texts.select("id", "label", "outside", "text").mapInArrow(run, schema)


def _remaining_pairs(opened: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Pairs (a, b) of open documents with different labels that may be similar enough.

    In each bucket one of the two is outside the commonest label.
    """
    each = opened.groupBy(F.col("id").alias("_id")).agg(
        F.first("label").alias("label"), F.max(F.col("label") != F.col("main")).alias("outside")
    )
    open_texts = stage(texts.join(each, F.col("id") == F.col("_id")).drop("_id"), "open")
    return candidate_pairs(stage(_rarest_shingles(open_texts, shingle), "rarest"))


def candidate_pairs(rare: DataFrame) -> DataFrame:
    """Pairs (a, b) that meet at a shingle of ``rare`` early enough to be similar, one of them outside.

    The smaller set of a similar pair must meet the larger one earlier than the
    larger one meets it. Only those earlier places are joined with all others, so
    pages that share a template, but too little for a link, form no pairs.
    """
    early = F.col("rest") * (100 + LEAST) >= 2 * LEAST * F.col("size")
    mate = rare.select("shingle", *(F.col(c).alias(f"mate_{c}") for c in ("id", "label", "size", "rest")))
    early_mate = F.col("mate_rest") * (100 + LEAST) >= 2 * LEAST * F.col("mate_size")
    enough = (100 + LEAST) * F.least("rest", "mate_rest") >= LEAST * (F.col("size") + F.col("mate_size"))
    fits = (F.col("label") != F.col("mate_label")) & enough
    outside = rare.where("outside")
    smaller = outside.where(early).join(mate, "shingle").where(fits & (F.col("size") <= F.col("mate_size")))
    larger = outside.join(mate.where(early_mate), "shingle").where(fits & (F.col("size") > F.col("mate_size")))
    return smaller.union(larger).select(F.greatest("id", "mate_id").alias("a"), F.least("id", "mate_id").alias("b"))


def link_documents(sets: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """(id, label) of linked sets. ``sets`` has id, size and bands, ``texts`` has id and text."""
    thrown = sets.select(F.explode("bands").alias("bucket"), "id", "size")
    several = thrown.groupBy(F.col("bucket").alias("_bucket")).count().where("count > 1")
    members = stage(thrown.join(several, F.col("bucket") == F.col("_bucket")).select("bucket", "id", "size"), "buckets")
    wanted = members.select(F.col("id").alias("_id")).distinct()
    texts = stage(texts.join(wanted, F.col("id") == F.col("_id"), "left_semi"), "texts")

    links, labels = None, None
    for turn in range(TURNS + 1):
        opened = stage(_open_buckets(members, labels, turn), "open")
        if opened.isEmpty():
            break
        if turn < TURNS:
            sized = opened.where("id = head").select("bucket", F.col("size").alias("mate_size"))
            alike = 100 * F.least("size", "mate_size") >= LEAST * F.greatest("size", "mate_size")
            pairs = opened.where("label != head_label").join(sized, "bucket").where(alike)
            pairs = pairs.select(F.greatest("id", "head").alias("a"), F.least("id", "head").alias("b"))
        else:
            pairs = _remaining_pairs(opened, texts, shingle)
        found = stage(_confirm(pairs.distinct(), texts, shingle), "confirmed")
        links = found if links is None else links.union(found)
        labels = components(links)
    if labels is None:
        return members.select("id", F.col("id").alias("label")).limit(0)
    return labels


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, row, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least id that the document is linked with, directly
    or through others; for a text without shingles its own, and null where the
    id is null. Rows with null ids take no part.
    """
    sketched = stage(sketch_documents(docs, shingle), "sketches")
    named = sketched.where("shingle_set is not null and doc_id is not null")
    sets = stage(
        named.groupBy("shingle_set").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")
        ),
        "sets",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    labels = link_documents(sets, texts, shingle)
    labels = labels.select(F.col("id").alias("_id"), "label")
    known = sets.join(labels, F.col("id") == F.col("_id"), "left").select(
        F.col("shingle_set").alias("_set"), F.coalesce("label", "id").alias("label")
    )
    joined = sketched.join(known, F.col("shingle_set") == F.col("_set"), "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return joined.select("doc_id", "row", "n_shingles", own.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group, the one with the least id; all columns as they were.

    Rows that repeat both id and text are one document and stay or go together;
    rows without an id all stay.
    """
    return drop_rows(docs, group_near_duplicates(docs, shingle).where("doc_id != component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of shingles, its group, and whether it stands for the group."""
    groups = group_near_duplicates(read(spark, tables_dir, "documents", "doc_id", "text"), REPORT_SHINGLE)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
