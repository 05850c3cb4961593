"""Drop lines that many documents share: menus, licence notes, footers.

Texts are split into lines; each line is known by a 128-bit hash of its key, the
line without white space at its ends and with A-Z in lower case. Documents
are counted per hash, and the places of lines over the threshold go back to
their documents, which are put together again from what is left. Only hashes
and places are shuffled by line; each text moves once.

A few lines may make up a large part of a corpus. Those with more than one in
``SHARE`` of all shared places are fewer than ``SHARE``, so they can be
broadcast; the others are joined by hash, and none of them is large.

A null or empty text is one empty line. Each row is a document, so a line of a
repeated row counts once for each. Other columns are kept; columns named like
the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodsense.llm.common import read, row_key, stage

DOCUMENTS = 10
SHARE = 20_000
BLANKS = b" \t\n\x0b\x0c\r"
LINES = "doc_id long, row long, place int, line binary, first boolean"


def line_places(docs: DataFrame) -> DataFrame:
    """One row per line of ``docs`` (doc_id, text) that is more than white space.

    ``line`` is the hash of its key, ``place`` its number in the text from 0;
    ``first`` marks a document's first line of that key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, places, lines, first = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                seen = set()
                # bytes.lower() changes A-Z alone
                for place, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                    if key := line.strip(BLANKS):
                        digest = xxhash.xxh3_128_digest(key)
                        of.append(i)
                        places.append(place)
                        lines.append(digest)
                        first.append(digest not in seen)
                        seen.add(digest)
            rows = pa.array(of, pa.int64())
            columns = [pa.array(places, pa.int32()), pa.array(lines, pa.binary()), pa.array(first, pa.bool_())]
            names = ["doc_id", "row", "place", "line", "first"]
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns[:2]), *columns], names)

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text").mapInArrow(run, LINES)


def shared_places(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """(doc_id, row, places) of the lines of ``docs`` that at least ``documents`` documents hold."""
    lines = line_places(docs)
    counts = lines.groupBy("line").agg(F.sum(F.col("first").cast("long")).alias("documents"), F.count("*").alias("times"))
    shared = stage(counts.where(F.col("documents") >= documents), "shared-lines")
    total = shared.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    is_hot = F.col("times") * SHARE > total
    hot = F.broadcast(shared.select(F.col("line").alias("_hot")).where(is_hot))
    marked = lines.join(hot, F.col("line") == F.col("_hot"), "left")
    rest = marked.where(F.col("_hot").isNull()).join(shared.where(~is_hot), "line", "left_semi")
    found = marked.where(F.col("_hot").isNotNull()).select("doc_id", "row", "place")
    places = found.unionByName(rest.select("doc_id", "row", "place"))
    return places.groupBy("doc_id", "row").agg(F.collect_set("place").alias("places"))


def drop_shared_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that at least ``documents`` of them hold.

    Adds ``n_lines``, the lines before, and ``n_dropped``.
    """
    shared = shared_places(docs, documents).select(F.col("doc_id").alias("_id"), F.col("row").alias("_row"), "places")
    same = (F.col("_key") == F.col("_row")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    docs = docs.drop("n_lines", "n_dropped")
    marked = docs.withColumn("_key", row_key()).join(shared, same, "left")
    source = marked.select(*[c for c in docs.columns if c != "text"], "text", "places")
    result = StructType(source.schema.fields[:-1]).add("n_lines", "long").add("n_dropped", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, places in zip(*batch.columns[-2:]):
                lines = (text.as_py() or "").split("\n")
                places = places.as_py() or []
                before.append(len(lines))
                dropped.append(len(places))
                for place in places:
                    lines[place] = None
                texts.append("\n".join(line for line in lines if line is not None))
            added = [pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], result.names)

    return source.mapInArrow(run, result).select(*docs.columns, "n_lines", "n_dropped")


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that at least ten of them share, as a digest of what is left."""
    kept = drop_shared_lines(read(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
