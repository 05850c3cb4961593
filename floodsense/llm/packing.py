"""Pack tokenized documents into training sequences of fixed length.

Documents are cut only where they exceed a sequence. How pieces share
sequences is decided on the histogram of their lengths (``packing_plan``); the
plan then reaches the pieces by rank: the first so many pieces of a length go
to one group of sequences, the next to another. Ranks are counted per task and
length and then added up, so neither a common length nor the whole corpus
meets in one task.

A null or empty text is a document of the closing token alone. Every row is
packed, repeated and null ids included. Other columns of the pieces are kept;
columns named like the results are replaced.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodsense.llm.common import read, stage
from floodsense.llm.packing_plan import Group, plan_sequences
from floodsense.llm.tokens import TokenBytes

CAPACITY = 2048
CLOSING = (0).to_bytes(4, "little")
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, tokens) of ``docs`` (doc_id, text).

    ``tokens`` holds little-endian unsigned 32-bit ids; a document ends with id
    0. ``tokenizer`` is a file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenBytes(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                row, piece, tokens = [], [], []
                for i, text in enumerate(part.column(1)):
                    ids = encoder.encode(text.as_py() or "") + CLOSING
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        row.append(i)
                        piece.append(k)
                        tokens.append(ids[at : at + 4 * capacity])
                number = pa.array(piece, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row, pa.int64())),
                        number,
                        pa.array([k * capacity for k in piece], pa.int64()),
                        pa.array([len(t) // 4 for t in tokens], pa.int64()),
                        pa.array(tokens, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    schema = "doc_id long, piece int, start long, length long, tokens binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds each piece's task and its rank among the task's pieces of that length."""
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("_task int, _turn long").fields])
    at = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(at).to_numpy()
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            first = np.cumsum(counts) - counts
            turn = np.empty(len(length), np.int64)
            turn[order] = np.arange(len(length)) - first[length[order]]
            turn += seen[length]
            seen += counts
            tasks = pa.array(np.full(len(length), task), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, tasks, pa.array(turn)], schema.names)

    return pieces.mapInArrow(run, schema)


def _places(groups: list[Group], full: int, capacity: int) -> list[tuple[int, ...]]:
    """(length, first rank, end rank, first sequence, pieces per sequence, offset) for the plan's groups."""
    rows, used, sequence = [], Counter(), 0
    for count, lengths in groups:
        offset = 0
        for length, each in sorted(Counter(lengths).items(), reverse=True):
            first = used[length]
            used[length] += count * each
            rows.append((length, first, used[length], sequence, each, offset))
            offset += length * each
        sequence += count
    rows.append((capacity, 0, full, sequence, 1, 0))
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``) with ``sequence_id`` and ``offset``."""
    pieces = pieces.drop("sequence_id", "offset")
    numbered = stage(_numbered(pieces, capacity), "pieces")
    blocks = numbered.groupBy("_task", "length").count()
    total = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    full = total.pop(capacity, 0)
    places = numbered.sparkSession.createDataFrame(
        _places(plan_sequences(total, capacity), full, capacity),
        "_length long, first long, end long, sequence long, each long, at long",
    )
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        F.col("_task").alias("_block"), F.col("length").alias("_size"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    ranked = numbered.join(before, (F.col("_task") == F.col("_block")) & (F.col("length") == F.col("_size")))
    ranked = ranked.withColumn("_rank", F.col("_turn") + F.col("_before"))
    # the plan's size is bounded by the number of lengths, not by the corpus
    placed = ranked.join(
        F.broadcast(places),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("end")),
    )
    turn = F.col("_rank") - F.col("first")
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + turn % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its tokens."""
    pieces = tokenize(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    # written first, so that a task never holds the tokenizer's Python worker and another one at once
    return pack(stage(pieces, "tokenized"), capacity)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packing of all documents; the tokenizer lies in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read(spark, tables_dir, "documents", "doc_id", "text"), tokenizer)
